"""Token ids, packing, totals and shards: exact round trips and hand-made totals."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm import packing, queries, sharding
from barwise.llm.rollups import changes, commit, totals
from barwise.llm.sequences import token_sequences
from barwise.llm.tokens import encoder


def test_ids_equal_the_reference_tokenizer(documents, tokenizer):
    texts = [text for _, text in documents[1] if text] + [" a  b ", "x<|endoftext|>y", "\n\n\tz", "it's 12é"]
    expected = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert all(encoder(tokenizer)(text).tolist() == e.ids for text, e in zip(texts, expected))
    assert encoder(tokenizer)(None).tolist() == []


def fewest_by_search(lengths, capacity):
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= capacity:
                place(i + 1, [*bins[:k], bins[k] + lengths[i], *bins[k + 1:]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_bound_and_packing_bracket_the_optimum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 21, 8)
        bins, offsets = packing.best_fit_decreasing(lengths, 20)
        assert np.bincount(bins, lengths).max() <= 20
        assert packing.fewest_bins(lengths, 20) <= fewest_by_search(sorted(lengths.tolist())[::-1], 20) <= bins.max() + 1


@pytest.mark.parametrize("part_pieces", [50_000, 90])
def test_packed_documents_are_whole_and_gapless(spark, documents, tokenizer, monkeypatch, part_pieces):
    monkeypatch.setattr(packing, "PART_PIECES", part_pieces)
    df, rows = documents
    found = packing.pack_documents(df, tokenizer).toPandas()
    for doc, text in rows:
        ids = np.append(encoder(tokenizer)(text), np.uint32(0))
        own = found[found.doc_id == doc].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1] and own.length.sum() == len(ids)
        assert set(own.length[1:]) <= {2048} and (len(own) == 1 or len(ids) > 2048)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() <= 1.03 * -(-found.length.sum() // 2048) + 1


def test_packed_pieces_carry_their_ids(spark, tokenizer):
    rows = [(None, "one two three"), (None, "four"), (5, "word " * 5000), (5, "six"), (6, None)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).toPandas()
    pieces = [np.frombuffer(ids, f"<u{width}").astype("<u4") for ids, width in zip(found.ids, found.id_bytes)]
    assert [(len(ids), zlib.crc32(ids.tobytes())) for ids in pieces] == list(zip(found.length, found.ids_crc32))
    assert set(found.id_bytes) == {2}
    assert sorted(np.concatenate(pieces).tolist()) == sorted(i for _, text in rows for i in [*encoder(tokenizer)(text).tolist(), 0])


def test_sequences_give_back_every_document(spark, documents, tokenizer):
    df, rows = documents
    pieces = {}
    for r in token_sequences(df, tokenizer, capacity=512).collect():
        ids = np.frombuffer(r.input_ids, f"<u{r.id_bytes}")
        assert len(ids) == 512
        for doc, at, a, b in zip(r.doc_ids, r.position_starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            pieces[doc, at] = ids[a:b]
    for doc, text in rows:
        joined = np.concatenate([pieces[key] for key in sorted(k for k in pieces if k[0] == doc)])
        assert joined.tolist() == [*encoder(tokenizer)(text), 0]


def test_totals_follow_signed_batches(spark, tmp_path):
    def counted(*rows):
        return spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long, tokenizer string")

    ledger = str(tmp_path / "ledger")
    first = changes(inserted=counted((1, "a", "en", 10, "v1"), (2, "a", "en", 5, "v1"), (3, None, "de", 7, "v1")))
    commit(first, ledger, "1")
    commit(first, ledger, "1")
    commit(changes(inserted=counted((1, "a", "en", 12, "v1")), deleted=counted((1, "a", "en", 10, "v1"), (3, None, "de", 7, "v1"))), ledger, "2")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in totals(spark, ledger).collect()}
    assert found == {("a", "en"): (2, 17), (None, "de"): (0, 0)}


@pytest.mark.parametrize("part_rows,count", [(100_000, 1003), (20, 1003), (20, 3), (20, 0)])
def test_shards_are_even_and_gapless(spark, monkeypatch, part_rows, count):
    monkeypatch.setattr(sharding, "PART_ROWS", part_rows)
    rows = spark.range(count).selectExpr("if(id % 3 = 0, null, id) as shard", "id % 2 as place")
    found = sharding.shuffle_into_shards(rows, 8).toPandas()
    sizes = found.groupby("shard").size().reindex(range(8), fill_value=0)
    assert len(found) == count and sizes.max() - sizes.min() <= 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_shards_hold_whole_documents(spark, documents, monkeypatch):
    df, rows = documents
    dealt = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda docs, n: dealt.append(docs) or sharding.shuffle_into_shards(docs, n))
    found = queries.document_shards(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    assert dealt[0].columns == df.columns
    expected = [(doc, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for doc, text in rows]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(expected, key=str)


def test_exchange_matrix_has_exact_sums():
    matrix = sharding.exchange_matrix(np.array([5, 0, 9]), np.array([4, 4, 6]), seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 9] and matrix.sum(axis=0).tolist() == [4, 4, 6]
