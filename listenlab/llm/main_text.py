"""The main text of web pages, by a recurrent labeller of their blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.llm.block_labeller import BlockLabeller, block_vectors, fit_labeller
from listenlab.llm.html_blocks import blocks_of
from listenlab.llm.words import by_bytes
from listenlab.sources.tables import read_table

#: The labeller's example pages are made of text from at most this many pages.
EXAMPLE_PAGES = 200


def extract(pages: DataFrame, example_pages: int = EXAMPLE_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    `text` joins the blocks that the labeller takes for the article, in page order, with an empty
    line between them; nothing else is cut. A null or empty page, or one without an article, has an
    empty text. The labeller is fitted on pages laid out at random from passages of a few of the
    given pages. Rows come back as often as they came; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    sample = pages.where("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id")).limit(example_pages)
    known = pages.join(F.broadcast(sample), "page_id").select("html").toArrow()
    passages = [b.text for page in sorted(known["html"].to_pylist()) for b in blocks_of(page)]
    weights = fit_labeller(passages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller(weights)
        for batch in by_bytes(batches, "html"):
            blocks = [blocks_of(page) for page in batch["html"].to_pylist()]
            labels = labeller.label([block_vectors(b) for b in blocks])
            texts = pa.array(
                ["\n\n".join(b.text for b, main in zip(*x, strict=True) if main) for x in zip(blocks, labels, strict=True)],
                pa.string(),
            )
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], texts, pc.utf8_length(texts).cast(pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all `pages`."""
    return extract(read_table(spark, sf_dir, "pages"))
