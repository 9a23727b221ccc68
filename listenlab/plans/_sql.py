"""Small SQL fragments (DuckDB dialect) shared by the SQL statements that state the jobs' results."""


def trim_ws(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def normalized(col: str) -> str:
    """Trimmed, each space-separated word capitalised, the rest lower case."""
    return (
        f"array_to_string(list_transform(string_split(lower({trim_ws(col)}), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


def to_mib(col: str) -> str:
    """A quantity such as `41.7MiB` in MiB, NULL otherwise."""
    pat = "'^([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*(B|KiB|MiB|GiB|TiB)$'"
    t = trim_ws(col)
    num = f"regexp_extract({t}, {pat}, 1)"
    unit = f"regexp_extract({t}, {pat}, 3)"
    return (
        f"(CASE WHEN {num} <> '' THEN CAST({num} AS DOUBLE) * CASE {unit} "
        "WHEN 'B' THEN 1.0/1048576 WHEN 'KiB' THEN 1.0/1024 WHEN 'MiB' THEN 1.0 "
        "WHEN 'GiB' THEN 1024.0 WHEN 'TiB' THEN 1048576.0 END END)"
    )


def keyed_bucket(col: str) -> str:
    return f"CAST(('0x' || substr(md5('123:' || CAST({col} AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS INTEGER)"
