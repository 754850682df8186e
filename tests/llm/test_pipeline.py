"""The corpus pipeline: each stage does its part and keeps the rest."""

from __future__ import annotations

import pytest
from tidemark.llm.segmentation import decode
from tidemark.sources.readers import read_table


# Made-up documents with missing and repeated ids, repeated rows, and columns named like the stages' own.
CLASHING = ["text_hash", "base", "spans", "terms", "found", "row", "doc", "class_id", "columns", "others", "item_id", "value", "id_key", "readable", "whole", "node"]
SCHEMA = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
FOX = "The quick brown fox jumps over the lazy dog while seven clever owls watch from their old tree and nobody says a word"
LEAK = "one question of the benchmark that nobody should ever learn by heart today"


def odd_documents(spark):
    texts = [(1, FOX), (1, FOX), (None, FOX + " indeed"), (2, f"Now {LEAK} or so"), (None, f"And {LEAK} again"), (None, "Write to some.one@mail.example soon"), (3, "Call +49 170 12345678 now"), (4, None), (None, None), (5, ""), (6, "\u00bd 12"), (None, "left alone"), (7, "long words " * 60_000)]
    return spark.createDataFrame([(i, t, None, None, *CLASHING) for i, t in texts], SCHEMA)


@pytest.mark.parametrize("block_items", [1, 100])
def test_leaks_are_dropped_whatever_the_block(spark, block_items):
    from tidemark.llm.decontaminate import without_leaks

    items = spark.createDataFrame([(1, LEAK), (2, "no such words"), (3, "left alone")], "item_id int, text string")
    left = without_leaks(odd_documents(spark), items, block_items=block_items)
    assert left.count() == 10 and left.where("text like '%benchmark%' or text = 'left alone'").count() == 0
