"""Token encoders and compressed blocks against the libraries themselves."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from trainyard.llm import sentencepieces, token_grammar, tokenizer_files

# Made up for the test: odd white space, marks of the models, several scripts.
TEXTS = ["", None, " ", "a  b", "\n\tx y", "<s> <0x00> <unk>", "<|endoftext|>, it's 'sun' THE The", "é, É é́ ß Σ",
         "trail  ", "a▁b", "梦 梦  \U0001F600", "word, word. " * 3000, "\x00", "12,345.67 don't"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string").repartition(3)


def test_sentencepiece_ids_and_texts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    rows = sentencepieces.decode(sentencepieces.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    assert sorted(sentencepieces.encode_and_decode(docs, path).collect(), key=lambda r: r["doc_id"]) == sorted(rows, key=lambda r: r["doc_id"])
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == original.encode(text)
        assert r["decoded"] == text.replace("▁", " ")
        assert r["tokens"] == "x"


def _unigram_model(path, byte_fallback, **rules):
    """A small unigram model written out by hand for the test."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepieces.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.name = "identity"
    for rule, value in {"add_dummy_prefix": True, "remove_extra_whitespaces": False, "escape_whitespaces": True, **rules}.items():
        setattr(model.normalizer_spec, rule, value)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, sentencepieces.BYTE) for b in range(256)] if byte_fallback else []
    words = ["▁", "▁a", "a", "b", "▁b", "ab", "s", "<", ">", "▁<", "word", "▁word", "w", "o", "r", "d", ",", "é", "0", "x", "un", "k"]
    pieces += [(w, -1.37 - 0.731 * k ** 0.9, sentencepieces.NORMAL) for k, w in enumerate(words)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize(("byte_fallback", "tidy"), [(True, False), (False, False), (True, True)])
def test_unigram_models(spark, docs, tmp_path, byte_fallback, tidy):
    path = _unigram_model(tmp_path / f"unigram-{byte_fallback}-{tidy}.model", byte_fallback, remove_extra_whitespaces=tidy)
    original = SentencePieceProcessor(model_file=path)
    for r in sentencepieces.encode_and_decode(docs, path).collect():
        assert r["ids"] == original.encode(TEXTS[r["doc_id"]] or "")
        assert r["decoded"] == original.decode(r["ids"])


def test_long_texts_are_decoded_in_whole_characters():
    within = np.array([False, True])
    ids = np.tile([0, 1, 1, 1], sentencepieces.DECODED_IDS)[3:]
    runs = list(sentencepieces._pieces(ids, within))
    assert len(runs) > 2 and all(run[0] == 0 for run in runs[1:])
    assert np.array_equal(np.concatenate(runs), ids)


def test_token_blocks_read_back(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_grammar.write_tokens(docs, str(tmp_path / "blocks"), tokenizer_files.text_encoder(spark, path), end_id=1)
    files = spark.read.parquet(str(tmp_path / "blocks"))
    tokenizer = Tokenizer.from_file(path)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in token_grammar.read_documents(files).collect()} == expected
    digests = sorted(token_grammar.token_digests(files).collect())
    assert [r["start"] for r in digests] == [sum(len(expected[k]) for k in range(i)) for i in range(len(TEXTS))]


def test_any_part_of_a_document_can_be_read():
    rng = np.random.default_rng(5)
    sizes = np.array([1, 0, 5000, 1, 3000])
    ids = rng.choice([3, 3, 3, 4, 5, 70000], sizes.sum())
    block = token_grammar.from_bytes(token_grammar.to_bytes(token_grammar.compress(ids, np.arange(5), sizes)))
    assert len(block.symbols) < len(ids) / 2
    ends = np.cumsum(sizes)
    for doc in (0, 2, 3, 4):
        whole = ids[ends[doc] - sizes[doc]:ends[doc]]
        for start, stop in ((0, sizes[doc]), (0, 1), (17, 90), (sizes[doc] - 1, sizes[doc] + 5), (4, 4)):
            assert token_grammar.read_tokens(block, doc, start, stop).tolist() == whole[start:stop].tolist()


def test_words_encoded_together_get_their_own_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcTHE'.,01\x00\x1f~<|>"), rng.integers(1, 9))) for _ in range(3000)]
    words = [" " + w if k % 3 else w for k, w in enumerate(words)] + ["", " ", "\n\t", "é", " ß梦", "<|endoftext|>", "'s", "x" * 900]
    rng.shuffle(words)

    def encode(texts):
        return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer_files.encode_words(tokenizer, encode)(words) == encode(words)
    assert tokenizer_files.encode_words(tokenizer, encode)([]) == []


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(6)
    phrases = [rng.integers(0, 50_000, n) for n in (2, 3, 7, 40, 600)]
    docs = [np.concatenate([phrases[k] for k in rng.integers(0, 5, 30)]) for _ in range(60)] + [np.full(4000, 9), np.array([], int)]
    sizes, ids = np.array([len(d) for d in docs]), np.concatenate(docs)
    block = token_grammar.compress(ids, np.arange(len(docs)), sizes)
    assert token_grammar.expand(block, block.symbols).tolist() == ids.tolist()
    assert len(block.symbols) < len(ids) / 50
    ends = np.append(block.begins, len(block.symbols))
    left = Counter(pair for a, b in zip(ends[:-1], ends[1:]) for pair in zip(block.symbols[a:b - 1].tolist(), block.symbols[a + 1:b].tolist()))
    assert max(left.values()) < token_grammar.LEAST
    for few in (np.array([], int), np.array([5])):
        assert token_grammar.compress(few, np.arange(1), np.array([len(few)])).symbols.tolist() == few.tolist()


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_grammar.write_tokens(empty, str(tmp_path / "none"), tokenizer_files.text_encoder(spark, path), end_id=1)
    assert token_grammar.token_digests(spark.read.parquet(str(tmp_path / "none"))).count() == 0
