"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM processes the feature vectors of a page's leaf blocks in order, so each block
is classified using the context on both sides (Leonhardt, Anand and Khosla, 2020). No manual labels
are needed. Crawled pages with semantic markup supply their own labels, and synthetic layouts cover
pages that have only class names or no markup hints at all.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from ringfence.llm.corpus import apply_text_udf, sanitize_text, expand_struct
from ringfence.llm.html_blocks import (
    BOILERPLATE_MASK,
    Block,
    PageParser,
    path_mask,
    build_feature_vectors,
)
from ringfence.llm.lstm import Batch, Tagger
from ringfence.llm.page_layouts import generate_labelled_page
from ringfence.llm.training import sample_texts

SAMPLE_PAGES = 400
SAMPLE_BYTES = 4 << 20
GENERATED_PAGES = 1_500
TRAINING_STEPS = 400

_PAGES_PER_STEP = 24
# Split longer pages into chunks, since a training step's runtime depends on its longest sequence.
_BLOCKS_PER_SEQUENCE = 60
_ARTICLE = path_mask("<article>")
_MAIN = path_mask("<main>")
_ARTICLE_TITLE_MASK = path_mask("<article>", "<h1>")
_HEADER_MASK = path_mask("<header>", "header")


@dataclass(frozen=True)
class MainTextExtractor:
    tagger: Tagger

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = SAMPLE_PAGES,
        sample_bytes: int = SAMPLE_BYTES,
        generated_pages: int = GENERATED_PAGES,
        steps: int = TRAINING_STEPS,
    ) -> "MainTextExtractor":
        """Train on a sample of the `html` column and on synthetic pages built from its words.

        The sample has at most `sample_pages` whole pages, up to `sample_bytes` in total. If the
        input is empty, only synthetic pages are used.
        """
        parser = PageParser()
        sources = pages.select(sanitize_text("html").alias("text"))
        sample = sample_texts(sources, sample_pages, sample_bytes)
        crawled = [parser.blocks(page) for page in sample["text"].to_pylist()]
        words = [
            word for page in crawled for block in page for word in block.text.split()
        ]
        examples = [
            generate_labelled_page(words or ["text"], seed, parser)
            for seed in range(generated_pages)
        ]
        examples += [
            (page, page_labels)
            for page in crawled
            if any(page_labels := _label_from_semantic_tags(page))
        ]

        inputs = build_feature_vectors([page for page, _ in examples])
        labels = np.concatenate([page_labels for _, page_labels in examples])
        sequences, offset = [], 0
        for page, _ in examples:
            rows, offset = np.arange(offset, offset + len(page)), offset + len(page)
            sequences += (
                np.array_split(rows, len(rows) // _BLOCKS_PER_SEQUENCE + 1)
                if page
                else []
            )
        rng = np.random.default_rng(0)

        def next_batch() -> Batch:
            batch = [
                sequences[i] for i in rng.integers(len(sequences), size=_PAGES_PER_STEP)
            ]
            rows = np.concatenate(batch)
            return inputs[rows], np.array([*map(len, batch)]), labels[rows]

        tagger = Tagger.untrained(inputs.shape[1])
        tagger.train(next_batch, steps)
        return cls(tagger)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add `text`, the main content blocks of `html` in page order, one per line, and n_chars.

        Character references are decoded, and whitespace within a block is collapsed to one space.
        Pages that are null, empty or have no main text yield "" and 0. Malformed HTML is parsed on
        a best-effort basis.
        """
        text = apply_text_udf(
            partial(_extract_main_texts, self.tagger), "string", sanitize_text("html")
        )
        n_chars = length(text).cast("long")
        return expand_struct(
            pages, struct(text.alias("text"), n_chars.alias("n_chars"))
        )


def _extract_main_texts(tagger: Tagger, sources: pa.Array) -> pa.Array:
    pages = [*map(PageParser().blocks, sources.to_pylist())]
    lengths = np.array([*map(len, pages)])
    if not lengths.any():
        return pa.array([""] * len(pages))
    predictions = np.split(
        tagger.predict(build_feature_vectors(pages), lengths) >= 0.5, lengths.cumsum()
    )
    main_blocks = map(compress, pages, predictions)
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks]
    )


def _label_from_semantic_tags(page: list[Block]) -> list[bool]:
    """Label non-boilerplate blocks inside <article> as main text, falling back to <main>."""
    paths = [0 if _is_boilerplate(block) else block.path for block in page]
    landmark = _ARTICLE if any(path & _ARTICLE for path in paths) else _MAIN
    return [bool(path & landmark) for path in paths]


def _is_boilerplate(block: Block) -> bool:
    """Return whether a block is boilerplate, ignoring any header around an article title."""
    is_title = block.path & _ARTICLE_TITLE_MASK == _ARTICLE_TITLE_MASK
    return bool(
        block.path
        & (BOILERPLATE_MASK & ~_HEADER_MASK if is_title else BOILERPLATE_MASK)
    )
