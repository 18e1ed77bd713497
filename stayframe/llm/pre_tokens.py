"""How a byte-level BPE tokenizer cuts a text before it merges bytes.

No token reaches across two pre-tokens, so each can be encoded on its own and
remembered.
"""

from __future__ import annotations

import re
import unicodedata

import regex

from stayframe.llm.byte_pairs import SPLIT

CUT = regex.compile(SPLIT)
#: The same for ASCII texts, in a pattern that takes half the time.
CUT_ASCII = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII)
#: Characters met so far whose category is settled.
settled: set[str] = set()


def all_settled(text: str) -> bool:
    """False for a text with a character that this Python knows no category
    for. Newer versions of Unicode make letters of some, and libraries differ in
    the version that they follow."""
    new = set(text) - settled
    if any(unicodedata.category(c) == "Cn" for c in new):
        return False
    settled.update(new)
    return True


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens. A text with an unsettled character stays whole,
    for the tokenizer itself to cut."""
    if text.isascii():
        return CUT_ASCII.findall(text)
    return CUT.findall(text) if all_settled(text) else [text]
