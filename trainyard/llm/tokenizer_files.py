"""Tokenizers of the tokenizers library, kept by each worker process."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trainyard.llm.hashing import SPACED, text_slices
from trainyard.llm.word_encoding import Encode, PartEncoder

#: Words encoded as one text.
JOINED = 200


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its words, because white space only separates them."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids
    spaces = " \t\n\x0b\x0c\r"
    return not ids(spaces) and all(ids(f"a{s}b{s}'s{s * 2}1") == ids("a") + ids("b") + ids("'s") + ids("1") for s in spaces)


def parts_are_plain(tokenizer: Tokenizer) -> bool:
    """Whether ASCII letters and punctuation never share a token, and case makes no difference."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids
    letters = string.ascii_letters
    return all(ids(x) == ids(x.lower()) for x in letters) and ids(letters) == ids(letters.lower()) and all(
        ids(f"{x}{p}") == ids(x) + ids(p) and (p == "'" or ids(f"{p}{x}") == ids(p) + ids(x)) for x in letters for p in string.punctuation)


def encode_words(tokenizer: Tokenizer, encode: Encode) -> Encode:
    """``encode`` for words of a tokenizer that drops white space: many words make one text.

    The letters that tokens stand for tell where each word ends. ASCII words can lose letters in
    the tokenizer but never gain any, so equal totals mean that nothing is lost; words of a text
    whose total differs, and words with other letters, are encoded one by one.
    """
    vocabulary, ending = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    letters = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    letters[list(vocabulary.values())] = [len(token.removesuffix(ending)) for token in vocabulary]

    def run(texts: list[str]) -> list[list[int]]:
        out: list[list[int] | None] = [None] * len(texts)
        ascii_words = [i for i, t in enumerate(texts) if t.isascii()]
        groups = [ascii_words[k:k + JOINED] for k in range(0, len(ascii_words), JOINED)]
        for group, ids in zip(groups, encode([" ".join([texts[i] for i in group]) for group in groups]), strict=True):
            have = np.concatenate([[0], np.cumsum(letters[ids])])
            want = np.cumsum([len(texts[i].strip()) for i in group])
            ends = np.searchsorted(have, want, side="right") - 1
            if have[-1] == want[-1] and (have[ends] == want).all():
                for i, a, b in zip(group, [0, *ends.tolist()], ends.tolist()):
                    out[i] = ids[a:b]
        apart = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(apart, encode([texts[i] for i in apart]), strict=True):
            out[i] = ids
        return out
    return run


@lru_cache(maxsize=4)
def _load(name: str) -> Callable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if drops_white_space(tokenizer):
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        return PartEncoder(encode_words(tokenizer, encode), ~SPACED, plain=parts_are_plain(tokenizer), whole=added)

    def by_text(texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for row, data, offsets in text_slices(texts):
            raw = data.tobytes()
            ids = encode([raw[a:b].decode() for a, b in pairwise(offsets)])
            yield row, np.array([len(x) for x in ids]), np.fromiter((i for x in ids for i in x), np.uint32)
    return by_text


def text_encoder(spark: SparkSession, path: str) -> Callable:
    """What gives a task its encoder for the tokenizer file at ``path`` (a JSON file)."""
    spark.sparkContext.addFile(path)
    return partial(_load, path.rsplit("/", 1)[-1])
