"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Byte-level BPE never merges across the start of a space-led word, nor from a
word into the marks or line break after it.  So Arrow cuts a batch of texts
there, each different word is looked up once per batch, and only words new to the
worker are encoded.  The ids equal those of encoding the whole text in one call.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from pyspark.sql import SparkSession

_WORD_START = re.compile(r"(?= \S)")
_TWO_SPACES = [" " + chr(i) for i in range(0x3001) if chr(i).isspace()]
#: Texts (in RE2) whose white space is more than single spaces, line breaks and
#: empty lines between words.
_UNEVEN = (r"[\t\v\f\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
           r"| (?:[ \n]|\z)|\n\n(?:[ \n]|\z)")
#: Marks that end a word (in RE2); an apostrophe may belong to the word.
_END_MARKS = r"([0-9A-Za-zÀ-ÖØ-öø-ɏ])([!-&(-/:-@\[-`{-~]+)( |\z)"


def byte_names() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + i) for i, byte in enumerate(others)}


_BYTE_NAMES = byte_names()
_SPACE = _BYTE_NAMES[0x20]
#: Latin letters as a byte-level vocabulary spells them.
_LETTERS = {chr(i): "".join(_BYTE_NAMES[byte] for byte in chr(i).encode()) for i in range(0x250) if chr(i).isalpha()}
#: Leads words that no space leads.
_GLUED = "\r"
#: A worker remembers the words it met since it last met this many new ones or
#: new words of this many characters, and those of the span before.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 8_000_000


def words_of(text: str) -> list[str]:
    """Cut ``text`` before every single space that leads a word.  The pieces
    join to the text again, and no token crosses a cut."""
    if text.endswith(" ") or any(pair in text for pair in _TWO_SPACES):
        return [piece for piece in _WORD_START.split(text) if piece]
    first, *rest = text.split(" ")
    words = [" " + word for word in rest]
    return [first, *words] if first else words


class Encoder(dict):
    """Turns texts into token ids, packed as little-endian unsigned 32-bit
    integers.  Strings that look like special tokens are ordinary text.

    As a mapping it gives the packed ids of a word that a space leads, or of
    what follows ``_GLUED`` as it stands.  It works them out when the word is
    first asked for.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self._earlier: dict[str, bytes] = {}
        self._chars = 0

    def encode(self, texts) -> list[bytes]:
        """Packed ids of each text of a list or Arrow column; a null text is
        empty."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(self) > REMEMBERED_WORDS or self._chars > REMEMBERED_CHARS:
            self._earlier = dict(self)
            self.clear()
            self._chars = 0
        kind = pa.large_string()
        column = pc.fill_null(texts.cast(kind) if isinstance(texts, pa.Array) else pa.array(texts, kind), "")
        uneven = pc.match_substring_regex(column, _UNEVEN)
        # Uneven texts are cut one by one below.
        cut = pc.replace_substring(pc.if_else(uneven, pa.scalar("", kind), column), "\n", f" {_GLUED}\n {_GLUED}")
        cut = pc.replace_substring_regex(cut, _END_MARKS, rf"\1 {_GLUED}\2\3")
        words = pc.split_pattern(pc.binary_join_element_wise(pa.scalar(_GLUED, kind), cut, pa.scalar("", kind)), " ")
        known = words.flatten().dictionary_encode()
        ids = [self[word] for word in known.dictionary.to_numpy(zero_copy_only=False)]
        ids = pa.array(ids, pa.large_binary()).take(known.indices)
        _, places, data = ids.buffers()
        word_ends = np.frombuffer(places, dtype=np.int64) if len(ids) else np.zeros(1, dtype=np.int64)
        ends = word_ends[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])].tolist()
        data = memoryview(data or b"")
        packed = [bytes(data[start:end]) for start, end in zip(ends[:-1], ends[1:])]
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            first, *rest = words_of(column[i].as_py())
            packed[i] = b"".join([self[_GLUED + first], *(self[word[1:]] for word in rest)])
        return packed

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            lead, text = ("", word[1:]) if word[:1] == _GLUED else (" ", word)
            try:
                # Letters alone are one unit of byte-pair encoding.
                unit = text if text.isascii() and text.isalpha() else "".join([_LETTERS[letter] for letter in text])
                ids = array("I", [token.id for token in self._tokenize(_SPACE + unit if lead else unit)]).tobytes()
            except KeyError:
                ids = array("I", self._tokenizer.encode(lead + text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self._chars += len(word)
        return ids


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    return Encoder(definition)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer's definition (a file of fixed size, about a
    megabyte), so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def text_batches(batches, column: str, chars: int = 4_000_000):
    """Cut Arrow batches so that each holds about ``chars`` characters of
    ``column`` at most (one longer text stands alone)."""
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for i, length in enumerate(lengths):
            if i > start and size + length > chars:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if len(lengths) > start:
            yield batch.slice(start)
