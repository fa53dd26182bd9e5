import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rdfloom.llm import packing
from tests.llm.odd_rows import SCHEMA, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_pieces(rows, expected):
    """Every id of every document lies in one piece, and windows are gapless and within their length."""
    documents, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for key, ids in expected.items():
        pieces = sorted(documents.pop(key), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert b"".join(r.input_ids for r in pieces) == np.array(ids, "<u4").tobytes()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert not documents
    padding = 0
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        total = sum(r.length for r in pieces)
        assert total <= pieces[0].window and pieces[0].window in packing.TIERS
        assert len({r.step_group for r in pieces}) == 1
        padding += pieces[0].window - total
    return padding, len(windows)


def test_every_id_is_packed_once_with_the_tokenizers_own_ids(spark):
    rows = {r[0]: r for r in odd_documents() if r[0] is not None}
    tokenizer = Tokenizer.from_file(PATH)
    expected = {k: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for k, r in rows.items()}
    found = packing.pack(spark.createDataFrame(list(rows.values()), SCHEMA).repartition(2), PATH)
    padding, _ = check_pieces(found.collect(), expected)
    assert padding < 2 * 2048  # at most one part-full window in each of the two partitions
    crc = found.select(packing.ids_checksum(found.input_ids).alias("c"), "input_ids").first()
    assert crc.c == zlib.crc32(crc.input_ids)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    pieces = packing.pack(df, PATH).selectExpr("sum(length)", "count(distinct sequence_id)").first()
    one = packing.pack(df.coalesce(1), PATH).selectExpr("sum(length)").first()
    assert pieces[0] == one[0]
    assert packing.pack(df.limit(0), PATH).count() == 0


def test_columns_that_clash_are_refused(spark):
    df = spark.createDataFrame([(1, "a", 2)], "doc_id long, text string, length long")
    assert packing.pack(df, PATH).count() == 1
    with pytest.raises(ValueError, match="length"):
        packing.pack(df, PATH, keep=["doc_id", "length"])


def test_step_groups_are_balanced():
    windows = [2048] * 40 + [1024] * 30 + [512] * 70
    groups = defaultdict(int)
    for window, group in zip(windows, packing.step_groups(windows, 16_384), strict=True):
        groups[group] += window
    assert max(groups.values()) - min(groups.values()) <= 2048
