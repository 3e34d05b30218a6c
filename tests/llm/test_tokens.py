import random

import numpy as np
import pytest

from keyforge.llm import packing, token_files
from keyforge.llm.tokens import WordTokens, tokenizer_file

TEXTS = [
    "Plain words, and punctuation... it's 's 't i' !!",
    "ΟΔΥΣΣΕΥΣ ΣΑΣ İstanbul",
    "áb ́ ẛ̣ ̣",
    "x<|endoftext|>y z 12ab 3",
    "no\xa0break spaces\x85and\x1ccontrols",
    "你好。_x_ x_ ***,",
    "",
    "a" * 5000 + " " + "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def plain_ids(tokenizer, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_word_memory_gives_the_ids_of_whole_texts(tokenizer):
    memory = WordTokens(tokenizer)
    for _ in range(2):
        found = memory.encode([t.encode() for t in TEXTS])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain_ids(tokenizer, t) for t in TEXTS]


def test_token_files_round_trip(spark, scratch, tokenizer):
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate([*TEXTS, None])] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    shards = token_files.write_token_files(docs, f"{scratch}/files", tokenizer, end_id=1, length=64)
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = plain_ids(tokenizer, text) + [1]
        assert (row.id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_sequences_are_read_at_random(scratch):
    path, ids = f"{scratch}/one.arrow", np.arange(64 * token_files.BATCH_SEQUENCES + 100)
    with open(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, 64, np.dtype("<u2"))
        for part in np.array_split(ids, 7):
            writer.add(part)
        writer.close()
    with token_files.SequenceFile(path) as file:
        assert file.sequence(5)[0].tolist() == list(range(320, 384))
        last, mask = file.sequence(token_files.BATCH_SEQUENCES + 1)
        assert mask.sum() == 36 and last[:36].tolist() == ids[-36:].tolist() and not last[36:].any()
        assert file.tokens(16_000, 16_450).tolist() == list(range(16_000, 16_450))


def test_token_files_of_no_documents(spark, scratch, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = token_files.write_token_files(docs, f"{scratch}/none", tokenizer, end_id=1)
    assert token_files.read_token_files(shards).count() == 0


@pytest.mark.parametrize("capacity,high", [(16, 16), (100, 40), (100, 3), (64, 64)])
def test_packing_fills_sequences_without_gaps(spark, capacity, high):
    rng = random.Random(capacity + high)
    lengths = [min(high, 1 + int(rng.expovariate(3 / high))) for _ in range(500)]
    rows = [(i, n, "old") for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string").repartition(5)
    sequences = {}
    for row in packing.pack(pieces, capacity).collect():
        assert row.length == lengths[row.doc_id]
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, sequences.values())) == len(lengths)
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) == best_fit_one_by_one(lengths, capacity)


def best_fit_one_by_one(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_long_documents_are_cut_and_empty_ones_kept(spark, tokenizer):
    docs = spark.createDataFrame([(1, "word " * 100), (2, None), (3, "")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer, end_id=0, capacity=64).collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in pieces] == [(1, 0, 0, 64), (1, 1, 64, 37), (2, 0, 0, 1), (3, 0, 0, 1)]
    assert packing.pack_documents(docs.limit(0)).count() == 0
