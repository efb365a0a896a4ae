"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message: pieces with scores, and the settings of normaliser and
trainer. ``build`` rebuilds all of it (character map, white-space rules, the mark for spaces,
unigram scores or merge order, byte fallback) for the tokenizers library, whose ids are checked
against those of the model's own library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from trainyard.llm.hashing import text_slices
from trainyard.llm.word_encoding import PartEncoder

MARK = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2

BYTE_NAME = re.compile("<0x[0-9A-F]{2}>")

#: About so many ids are decoded at once.
DECODED_IDS = 1 << 17


def _merges(pieces: dict[str, tuple[int, float]]) -> list[tuple[str, str]]:
    """Every pair that makes a piece, best score first; equal scores by the parts' ids."""
    out = []
    for piece, (_, score) in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                out.append((-score, pieces[left][0], pieces[right][0], left, right))
    return [(left, right) for *_, left, right in sorted(out)]


def splits_at_spaces(spec) -> bool:
    """Whether no piece reaches from a word into the space after it, so words can be encoded one by one."""
    return not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in spec.pieces if p.type in (NORMAL, USER_DEFINED))


def build(message: bytes, dummy_prefix: bool = True) -> Tokenizer:
    """The tokenizer that a serialised SentencePiece model describes.

    Without ``dummy_prefix`` no space is put before a text, whatever the model says.
    """
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(message)
    rules, trainer = spec.normalizer_spec, spec.trainer_spec
    unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
    if trainer.model_type == UNIGRAM:
        # No text holds a plain space by now, so the names given here to pieces that are no text never match.
        names = [p.piece if p.type in (NORMAL, USER_DEFINED, BYTE) else f" {i}" for i, p in enumerate(spec.pieces)]
        model = models.Unigram([(n, p.score) for n, p in zip(names, spec.pieces, strict=True)], unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        text = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER_DEFINED)}
        model = models.BPE({p.piece: i for i, p in enumerate(spec.pieces)}, _merges(text),
                           unk_token=spec.pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    out = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] * (rules.add_dummy_prefix and dummy_prefix) + [normalizers.Replace(" ", MARK)]
    out.normalizer = normalizers.Sequence(steps)
    if splits_at_spaces(spec):
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    begin = [] if trainer.byte_fallback else [
        decoders.Replace(Regex(f"^{re.escape(model.id_to_token(unknown))}$"), trainer.unk_surface)]
    ends = [decoders.Strip(" ", 1, 0)] * (rules.add_dummy_prefix and dummy_prefix)
    out.decoder = decoders.Sequence([*begin, decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return out


@lru_cache(maxsize=4)
def _unprefixed(path: str) -> Tokenizer:
    """The tokenizer that puts no space before a text, shared by encoding and decoding."""
    with open(path, "rb") as file:
        return build(file.read(), dummy_prefix=False)


@lru_cache(maxsize=4)
def _decoder(path: str) -> tuple[Tokenizer, np.ndarray, np.ndarray]:
    """The tokenizer without a leading space, which ids stand for text, and which continue a character."""
    with open(path, "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    shown = np.array([p.type in (NORMAL, USER_DEFINED, UNKNOWN, BYTE) for p in spec.pieces])
    within = np.array([p.type == BYTE and 0x80 <= int(p.piece[3:5], 16) < 0xC0 for p in spec.pieces])
    return _unprefixed(path), shown, within


@lru_cache(maxsize=4)
def _encoder(path: str) -> Callable:
    """Encoder of text columns, kept by each worker process with the words it has met."""
    with open(path, "rb") as file:
        message = file.read()
    original = SentencePieceProcessor(model_proto=message)
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(message)
    rules = spec.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not splits_at_spaces(spec):
        whole = build(message)

        def by_text(texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for row, data, offsets in text_slices(texts):
                raw = data.tobytes()
                strings = [raw[a:b].decode() for a, b in pairwise(offsets)]
                ids = _verified(strings, [e.ids for e in whole.encode_batch_fast(strings, add_special_tokens=False)], original.encode(strings))
                yield row, np.array([len(x) for x in ids]), np.fromiter((i for x in ids for i in x), np.uint32)
        return by_text

    lead = " " if rules.add_dummy_prefix else ""
    tokenizer = _unprefixed(path)

    def encode(parts: list[str]) -> list[list[int]]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        # The original adds the leading space itself, but not to an empty text.
        same = [k for k, p in enumerate(parts) if len(p) > len(lead) and p.startswith(lead)]
        checked = _verified([parts[k] for k in same], [ids[k] for k in same], original.encode([parts[k][len(lead):] for k in same]))
        for k, x in zip(same, checked, strict=True):
            ids[k] = x
        return ids

    space = np.zeros(256, dtype=bool)
    space[0x20] = True
    return PartEncoder(encode, space, lead.encode())


def _verified(texts: list[str], ids: list[list[int]], expected: list[list[int]]) -> list[list[int]]:
    """``ids`` if the original library agrees on every text.

    A unigram model of the tokenizers library also reads the written name of a byte, like <0x0A>,
    as that byte; such texts get the original's ids.
    """
    for k, (text, ours, theirs) in enumerate(zip(texts, ids, expected, strict=True)):
        if ours != theirs and BYTE_NAME.search(text):
            ids[k] = theirs
        elif ours != theirs:
            raise ValueError(f"the rebuilt tokenizer disagrees with the model's own library on {text!r}: {ours} and {theirs}")
    return ids


def _encoded(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(SparkFiles.get(name))
        for batch in batches:
            for row, sizes, ids in encode(batch.column("text")):
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield batch.slice(row, len(sizes)).append_column("ids", pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))))
    return run


def _decoded(name: str, lead: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shown, within = _decoder(SparkFiles.get(name))
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            ids = lists.flatten().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            # Rows go out in small runs, so that neither side holds a whole batch of texts twice.
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bounds[1:] // DECODED_IDS)) + 1, [len(lists)]])
            for first, last in pairwise(cuts.tolist()):
                rows = [list(_pieces(ids[a:b], within)) for a, b in pairwise(bounds[first:last + 1])]
                if last - first == 1:  # perhaps one long text
                    texts = ["".join(tokenizer.decode(piece[shown[piece]].tolist(), False) for piece in rows[0])]
                else:
                    found = iter(tokenizer.decode_batch([piece[shown[piece]].tolist() for row in rows for piece in row], False))
                    texts = ["".join(next(found) for _ in row) for row in rows]
                texts = [text[1:] if lead and text[:1] == " " else text for text in texts]
                yield batch.slice(first, last - first).append_column("decoded", pa.array(texts, pa.string()))
    return run


def _pieces(ids: np.ndarray, within: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of one text in runs of about ``DECODED_IDS`` that part no character's bytes."""
    start = 0
    while start < len(ids):
        stop = start + DECODED_IDS
        while stop < len(ids) and within[ids[stop]]:
            stop += 1
        yield ids[start:stop]
        start = stop


def _shipped(df: DataFrame, model_path: str) -> str:
    """Send the model file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def _puts_space_first(model_path: str) -> bool:
    """Whether the model puts a space before every text."""
    with open(model_path, "rb") as file:
        return sentencepiece_model_pb2.ModelProto.FromString(file.read()).normalizer_spec.add_dummy_prefix


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ids (array of int) added: the token ids of the column text.

    No start or end ids are added. Null and empty texts have no ids. Every distinct word (every
    text, for models that join words) is also encoded by the model's own library, and a
    difference stops the job. ``docs`` must not have a column named ids.
    """
    name = _shipped(docs, model_path)
    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(_encoded(name), f"{kinds}, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column decoded added: the text that the column ids stands for.

    Bytes that are no UTF-8 become replacement characters; null ids give an empty text. Unless
    the model changes characters, decoding gives the encoded text back, with the mark for
    spaces as a space.
    """
    name = _shipped(encoded, model_path)
    kinds = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(_decoded(name, _puts_space_first(model_path)), f"{kinds}, decoded string")


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``decode(encode(docs))`` in one worker process a task instead of two."""
    name = _shipped(docs, model_path)
    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    encoded, decoded = _encoded(name), _decoded(name, _puts_space_first(model_path))
    return docs.mapInArrow(lambda batches: decoded(encoded(batches)), f"{kinds}, ids array<int>, decoded string")
