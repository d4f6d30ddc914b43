"""Porter's suffix-stripping stemmer, as published in 1980.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 130-137.
This follows the paper's rules without the later changes made in widely used
implementations: no guard for words of one or two letters, step 2 maps
``abli`` to ``able`` (not ``bli`` to ``ble``) and has no ``logi`` rule, and
step 1c turns ``y`` into ``i`` whenever the stem has a vowel.

A word is a string of lower-case ASCII letters. Notation of the paper: ``m``
is the measure of a stem, the number of vowel-consonant sequences in it;
``*v*`` means the stem has a vowel; ``*d`` that it ends in a double consonant;
``*o`` that it ends consonant-vowel-consonant where the last is not w, x or y.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def _pattern(word: str) -> str:
    """The word as a string of 'c' and 'v'; a y is a consonant unless it follows one."""
    pattern, last = [], "v"
    for ch in word:
        last = "v" if ch in "aeiou" or ch == "y" and last == "c" else "c"
        pattern.append(last)
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _pattern(stem).count("vc")


def _has_vowel(stem: str) -> bool:
    return "v" in _pattern(stem)


def _double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _pattern(stem)[-1] == "c"


def _cvc(stem: str) -> bool:
    if len(stem) < 3:
        return False
    p = _pattern(stem)
    return p[-3:] == "cvc" and stem[-1] not in "wxy"


# Suffix rules of steps 2, 3 and 4 of the paper, each as (suffix, replacement),
# in the paper's order. The longest matching suffix decides; when its
# condition fails the word is left as it is.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes):
    best = None
    for suffix in suffixes:
        key = suffix[0] if isinstance(suffix, tuple) else suffix
        if word.endswith(key) and (best is None or len(key) > len(best[0] if isinstance(best, tuple) else best)):
            best = suffix
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_rule(w: str, rules, min_measure: int) -> str:
    rule = _longest(w, rules)
    if rule is None:
        return w
    suffix, replacement = rule
    stem = w[: -len(suffix)]
    return stem + replacement if _measure(stem) > min_measure else w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4_SUFFIXES)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of one lower-case ASCII word."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rule(w, STEP2_RULES, 0)
    w = _replace_rule(w, STEP3_RULES, 0)
    w = _step4(w)
    return _step5(w)


# Stems of words seen by this Python worker. Tokens repeat heavily, so each
# distinct word is stemmed about once per worker; the cache is emptied when it
# grows past the limit, which bounds worker memory on long-tailed vocabularies.
_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 500_000


def cached_stem(word: str) -> str:
    hit = _CACHE.get(word)
    if hit is None:
        if len(_CACHE) >= _CACHE_LIMIT:
            _CACHE.clear()
        hit = stem(word)
        _CACHE[word] = hit
    return hit


def stem_array(words: pa.Array) -> pa.Array:
    """Stem each word of a batch; each distinct word is looked up once."""
    distinct = words.dictionary_encode()
    stems = pa.array([None if w is None else cached_stem(w) for w in distinct.dictionary.to_pylist()], pa.string())
    return stems.take(distinct.indices)


def stem_and_join_array(token_lists: pa.Array) -> pa.Array:
    """Stem every token of each row's list and join them with single spaces; a null list gives ``''``."""
    lists = pc.fill_null(token_lists, pa.scalar([], token_lists.type)) if token_lists.null_count else token_lists
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, stem_array(lists.flatten())), " ")
