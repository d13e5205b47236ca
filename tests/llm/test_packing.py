import random
import re
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintape.llm import packing
from chaintape.llm.tokenizer import LibraryEncoder, tokenizer_path
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.samples import BYTE_BPE, library_encoder
from tests.plain import group_by


def naive_bin_pack(lengths: list[int], capacity: int, open_bins: int) -> list[int]:
    """Return each item's best-fit offset, tracking open bins as a list of fill levels."""
    fill_levels, offsets = [], []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if offset:
            fill_levels.remove(offset)
        elif len(fill_levels) == open_bins and length < capacity:
            fill_levels.remove(max(fill_levels))
        if offset + length < capacity:
            fill_levels.append(offset + length)
        offsets.append(offset)
    return offsets


def assert_contiguous(placements: list[tuple[int, int, int]], capacity: int) -> None:
    for bin_items in group_by(
        sorted(placements), lambda placement: placement[0]
    ).values():
        ends = list(accumulate(length for _, _, length in bin_items))
        assert [offset for _, offset, _ in bin_items] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, open_bins):
    packer = packing.BestFitPacker(12, open_bins)
    placements = [(*packer.place(length), length) for length in lengths]
    assert [offset for _, offset, _ in placements] == naive_bin_pack(
        lengths, 12, open_bins
    )
    assert_contiguous(placements, 12)


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(odd_docs):
    expected = []
    for doc in odd_docs.collect():
        ids = np.array([*library_encoder(BYTE_BPE)(doc.text), 2], "<u4")
        chunks = np.split(ids, range(len(ids) % 10 or 10, len(ids), 10))
        starts = accumulate(map(len, chunks), initial=0)
        for index, (chunk, start) in enumerate(zip(chunks, starts, strict=False)):
            expected.append((doc.doc_id, index, start, len(chunk), chunk.tobytes()))
    chunks = packing.encode_and_chunk(
        odd_docs, LibraryEncoder(tokenizer_path(BYTE_BPE)), 2, capacity=10
    )
    packed_df = packing.pack_pieces(chunks, shards=3, capacity=10)
    packed_rows = to_sorted_rows(packed_df)
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_contiguous([(row[5], row[6], row[3]) for row in packed_rows], 10)
    sequences = dict(
        to_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for *_, ids, index, offset in packed_rows:
        assert sequences[index][4 * offset :].startswith(ids)


def test_packing_is_near_optimal_and_independent_of_input_order(spark):
    lengths = random.Random(1).choices(range(1, 700), k=3000)
    chunks_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    )
    packed_rows = to_sorted_rows(packing.pack_pieces(chunks_df, shards=2))
    assert packed_rows == to_sorted_rows(
        packing.pack_pieces(chunks_df.repartition(7), shards=2)
    )
    assert len({row[2] for row in packed_rows}) <= 1.005 * sum(lengths) / 1024


def test_packing_is_independent_of_arrow_batch_size(spark):
    def pack_with_batch_size(batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        chunks_df = session.range(500).selectExpr("id", "id * id % 997 + 1 AS length")
        return to_sorted_rows(
            packing.pack_pieces(chunks_df, shards=1, open_bins=4, lookahead=16)
        )

    assert pack_with_batch_size(7) == pack_with_batch_size(10_000)


def test_chunks_with_invalid_length_get_null_placement(spark):
    rows = [(None, "x"), (0, "x"), (4, "x"), (4, "x"), (9, "x")]
    chunks_df = spark.createDataFrame(rows, "length int, offset string")
    tagged_df = chunks_df.selectExpr("*", "map('a', 1) AS tags", "2 AS `with.dot`")
    assert to_sorted_rows(
        packing.pack_pieces(tagged_df, 1, capacity=8).drop("tags", "with.dot")
    ) == [
        (None, None, None),
        (0, None, None),
        (4, 0, 0),
        (4, 0, 4),
        (9, None, None),
    ]


def test_token_ids_are_not_passed_to_packing_udf(spark, capsys):
    chunks_df = spark.createDataFrame(
        [(1, 1, b"\2\0\0\0")], "doc_id long, length long, ids binary"
    )
    packing.pack_pieces(chunks_df, shards=2).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan
    (udf_args,) = re.findall(r"ArrowEvalPython \[pack\(struct\((.*?)\)\)", plan)
    assert udf_args.split(", ")[::2] == ["shard", "length"]


def test_downstream_filter_or_limit_does_not_change_placements(spark):
    chunks_df = spark.range(500).selectExpr("id", "id * id % 997 + 1 AS length")
    packed_df = packing.pack_pieces(chunks_df, shards=2)
    all_rows = to_sorted_rows(packed_df)
    assert to_sorted_rows(packed_df.filter("id < 50")) == all_rows[:50]
    assert set(to_sorted_rows(packed_df.limit(20))) < set(all_rows)
