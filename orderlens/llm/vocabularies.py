"""Tokenizer files on executors, and where a text may be cut without changing its tokens."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

#: The pattern by which byte-level BPE vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: SPLIT_PATTERN always starts a new token at a space before a character that isn't white space.
SAFE_CUT = re.compile(r"(?= \S)")


#: Longer runs of white space are encoded in parts of this many characters.
SPACE_CHARACTERS = 1 << 16
_LONG_SPACE = re.compile(r"\s{%d,}" % (SPACE_CHARACTERS + 2))


def vocabulary_folder() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def read_file(path: str) -> bytes:
    """A tokenizer file, read where the job starts; executors get its content, not its path."""
    with open(path, "rb") as file:
        return file.read()


def cuts_are_safe(definition: bytes) -> bool:
    """Whether a tokenizers .json file splits texts by SPLIT_PATTERN and has no tokens that reach over a space."""
    parsed = json.loads(definition)
    before = parsed.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = parsed.get("added_tokens") or []
    reaching = any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or " " in t["content"] for t in added)
    return plain and not parsed.get("normalizer") and not parsed.get("post_processor") and not reaching


def _within_spaces(text: str) -> list[str]:
    """text cut within its very long runs of white space, which tokenizers can't take whole.

    SPLIT_PATTERN takes such a run as one piece to be merged, but leaves its
    last character to a following word; the cuts leave that as it is. Repeated
    characters merge into pairs, pairs of pairs and so on from their first one,
    so cuts lie a power of two behind it and change no token. Only in long mixtures of
    different white space can the tokens at a cut be others than those of the whole run.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) > SPACE_CHARACTERS else ():
        end = run.end() - (run.end() < len(text))
        parts.append(text[at : run.start()])
        at = run.start()
        while end - at > 2 * SPACE_CHARACTERS:
            cut = at + SPACE_CHARACTERS
            first = at + len(text[at:cut].rstrip(text[cut]))
            if not text[first : first + SPACE_CHARACTERS].strip(text[cut]):
                cut = first + SPACE_CHARACTERS
            parts.append(text[at:cut])
            at = cut
        parts.append(text[at:end])
        at = end
    return [part for part in [*parts, text[at:]] if part] or [text]


def chunks(text: str, size: int) -> list[str]:
    """text cut at safe places into parts of about `size` characters, longer where it has no such place."""
    parts, at = [], 0
    while len(text) - at > size:
        cut = SAFE_CUT.search(text, at + size)
        if not cut:
            break
        parts += _within_spaces(text[at : cut.start()])
        at = cut.start()
    return parts + _within_spaces(text[at:])


@lru_cache(maxsize=2)
def rank_encoder(definition: bytes):
    """The encoder of a .tiktoken rank file."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
