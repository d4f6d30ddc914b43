"""Text expressions: letter tokens, stop-word removal, word pairs, stemming.

Token lists are made by built-in functions. Porter stemming, which none of them
provides, runs in Python as an Arrow UDF with a per-worker cache of stems. Where only
the cleaned text is wanted, one such UDF does all steps on whole columns, so that no
token list is passed on. These are narrow maps: cleaning never shuffles tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions import porter
from ratecraft.session import ship_package

LETTER_RUN = "[A-Za-z]+"

# What each byte of a UTF-8 text becomes: a lower-case ASCII letter, or a space.
_LETTER_OF = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8)


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of ASCII letters, lower-cased, in order; null text gives [].

    Runs are taken before lower-casing, so letters such as ``İ`` that lower to
    ASCII never become tokens; every other character only separates runs.
    """
    col = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(LETTER_RUN), F.lit(0))
    return F.transform(runs, lambda w: F.lower(w))


def remove_stop_words(df: DataFrame, input_col: str, output_col: str, words: list[str]) -> DataFrame:
    """Drop tokens equal to a stop word, keeping order and repeats.

    Uses the JVM stop-word filter, which looks words up in a hash set; the
    list is the small ``stopword`` table passed as a literal.
    """
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=list(words),
                               caseSensitive=True)
    return remover.transform(df)


def space_tokens(clean_text: Column | str) -> Column:
    """Split cleaned text on single spaces; ``''`` gives one empty token."""
    col = F.col(clean_text) if isinstance(clean_text, str) else clean_text
    return F.split(col, " ")


def words_of(clean_text: Column | str) -> Column:
    """The non-empty words of cleaned text (a native array function, no lambda)."""
    return F.array_remove(space_tokens(clean_text), "")


def with_adjacent_pairs(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: ``'w1 w2'`` for each adjacent pair of ``input_col``; fewer than two give [].

    Uses the JVM n-gram transformer, which slides over the list in compiled
    code rather than an interpreted lambda per element.
    """
    from pyspark.ml.feature import NGram

    return NGram(n=2, inputCol=input_col, outputCol=output_col).transform(df)


@F.arrow_udf(T.StringType())
def _stem_and_join_udf(tokens: pa.Array) -> pa.Array:
    return porter.stem_and_join_array(tokens)


@F.arrow_udf(T.StringType())
def _stem_word_udf(words: pa.Array) -> pa.Array:
    return porter.stem_array(words)


def _only_letters(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and a space for every other byte; null gives ``''``."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    letters = _LETTER_OF[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(letters), None, 0, texts.offset)


def clean_texts(texts: pa.Array, stop_words: frozenset[str]) -> pa.Array:
    """Letter runs, lower-cased, stop words dropped, stemmed and joined by single spaces."""
    runs = pc.ascii_split_whitespace(_only_letters(texts))
    words = runs.flatten().dictionary_encode()
    stems = pa.array([porter.cached_stem(w) if w and w not in stop_words else None for w in words.dictionary.to_pylist()], pa.string())
    found = stems.take(words.indices)
    kept = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])
    offsets = runs.offsets.to_numpy()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept[offsets - offsets[0]], pa.int32()), found.drop_null()), " ")


def cleaned(text: Column | str, stop_words: list[str]) -> Column:
    """The text's Porter stems without stop words, joined by single spaces (see :func:`clean_texts`)."""
    ship_package()
    words = frozenset(stop_words)

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return clean_texts(texts, words)

    return clean(text)


def stem_and_join(tokens: Column) -> Column:
    """Porter stems of a token list, joined by single spaces."""
    ship_package()
    return _stem_and_join_udf(tokens)


def stem_word(word: Column) -> Column:
    """Porter stem of one word per row."""
    ship_package()
    return _stem_word_udf(word)
