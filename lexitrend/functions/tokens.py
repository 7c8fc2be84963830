"""Column expressions that turn a text line into its tokens.

Two rules are offered:

* ``"punct"`` deletes the 32 ASCII punctuation characters, lower-cases and
  splits on white space. Digits, accented letters, curly quotes and dashes
  outside ASCII stay inside tokens, so ``well-known`` becomes ``wellknown``.
* ``"alpha"`` lower-cases, then deletes every character that is neither a
  letter a-z nor white space, so ``Café, 1st`` gives ``caf`` and ``st``.

White space is the set Python's ``str.split()`` splits on, which includes the
no-break space and the information separators U+001C-U+001F. Everything here is
a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, in code point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# White space for splitting: the characters Python's str.split() treats as
# white space, as code points.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _class_of_code_points(code_points: list[int]) -> str:
    return "".join(f"\\x{{{cp:X}}}" for cp in code_points)


# Regular expressions in the syntax shared by Java and RE2.
PUNCT_PATTERN = "[" + "".join("\\" + c for c in ASCII_PUNCTUATION) + "]"
WHITESPACE_CLASS = _class_of_code_points(WHITESPACE_CODE_POINTS)
SPLIT_PATTERN = f"[{WHITESPACE_CLASS}]+"
NOT_ALPHA_PATTERN = f"[^a-z{WHITESPACE_CLASS}]"
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))

MODES = ("punct", "alpha")


def normalize(line: Column, mode: str = "punct") -> Column:
    """The line as the tokenizer sees it, before splitting, with a space for each white space character.

    Single characters are replaced and split at without regular expressions,
    which would test each character against the whole class.
    """
    spaces = " " * len(WHITESPACE)
    if mode == "punct":
        return F.lower(F.translate(line, WHITESPACE + ASCII_PUNCTUATION, spaces))
    if mode == "alpha":
        return F.regexp_replace(F.translate(F.lower(line), WHITESPACE, spaces), "[^a-z ]+", "")
    raise ValueError(f"unknown token mode {mode!r}; use one of {MODES}")


def tokens(line: Column, mode: str = "punct") -> Column:
    """Ordered tokens of a line, repeats kept, never an empty token.

    A NULL line gives an empty list, like an empty line.
    """
    parts = F.split(normalize(F.coalesce(line, F.lit("")), mode), " ", -1)
    return F.array_remove(parts, "")
