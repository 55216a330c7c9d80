"""Exact token counts at every prefix of a text, for budgets and truncation.

The vocabulary merges word by word, so the count at a prefix is the count at
the last white space before it plus that of the unfinished stretch behind.
One pass stores the counts at all white space; inside a stretch, dynamic
programming over its own prefixes gives the rest.  Questions such as "how
many tokens has this text" or "how much of it fits into 2048 tokens" are then
look-ups, not new encodings.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, islice
from unicodedata import combining

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tessera.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Token limit of a training sequence.
SEQUENCE_TOKENS = 2048

#: Distinct stretches whose counts a worker remembers before it starts afresh.
REMEMBERED = 1 << 20

#: ASCII white space ends a stretch: no token, merge or normalisation reaches across it.
_STRETCH = re.compile(r"[^ \t\n\r\f\v]+")


class PrefixCounter:
    """Token counts of texts and of their prefixes under one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.longest = max(map(len, self.vocab))
        #: The same merges for a word that goes on: nothing marks its last character.
        self.open_word = BPE(self.vocab, [tuple(pair) for pair in model["merges"]])
        self.reserved = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Splits a text so that every second part is a reserved string; nothing else matches without any.
        self.reserved_parts = re.compile("(" + ("|".join(map(re.escape, self.reserved)) or r"(?!)") + ")")
        self.known: dict[str, int] = {}
        self.follows = lru_cache(maxsize=1 << 18)(self._follows)

    def learn(self, stretches: set[str]) -> None:
        """Count the tokens of stretches that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            new = list(stretches)
        else:
            new = [x for x in stretches if x not in self.known]
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, found), strict=True))

    def table(self, text: str) -> tuple[list[str], list[int]]:
        """The stretches of a text, and the token count before each of them and in all."""
        stretches = _STRETCH.findall(text)
        self.learn(set(stretches))
        return stretches, list(accumulate(map(self.known.__getitem__, stretches), initial=0))

    def _follows(self, token: str, after: str, last: bool) -> bool:
        """Whether ``token`` can stand behind ``after``: merging both together leaves them apart."""
        if last:
            found = [x.value for x in self.tokenizer.model.tokenize(after + token)]
            return found == [after, token + self.end]
        return [x.value for x in self.open_word.tokenize(after + token)] == [after, token]

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of word[:0], word[:1], ..., word for a word in the tokenizer's own alphabet.

        The tokens of a prefix are those of a shorter prefix and one more, and
        only one choice of that last token agrees with the merge order.
        """
        counts, tokens, finished = [0], [""], [0]
        for end in range(1, len(word) + 1):
            starts = range(max(0, end - self.longest), end)
            for last in (False, True):
                suffix = self.end if last else ""
                start = next(
                    s for s in starts if word[s:end] + suffix in self.vocab and (not s or self.follows(word[s:end], tokens[s], last))
                )
                if last:
                    finished.append(counts[start] + 1)
                else:
                    found = counts[start] + 1, word[start:end]
            counts.append(found[0])
            tokens.append(found[1])
        return finished

    def units(self, text: str) -> list[str]:
        """The shortest parts of a text that are normalised each on their own."""
        normalize = lru_cache(maxsize=None)(self.tokenizer.normalizer.normalize_str)
        if list(map(normalize, text)) == list(normalize(text)):
            return list(text)
        found: list[str] = []
        for char in text:
            last = found[-1][-3:] if found else ""  # a Hangul syllable has three parts, other pairs join directly
            if last and (combining(char) or normalize(last + char) != normalize(last) + normalize(char)):
                found[-1] += char
            else:
                found.append(char)
        return found

    def inside(self, stretch: str) -> list[int | None]:
        """Token counts of stretch[:0], stretch[:1], ..., stretch.

        None behind characters that can't be cut there: within a reserved
        string, or where normalising joins a character with the next.
        """
        counts: list[int | None] = [0]
        for k, part in enumerate(self.reserved_parts.split(stretch)):
            before = counts[-1]
            if k % 2:
                counts += [None] * (len(part) - 1) + [before + 1]
                continue
            units = self.units(part)
            sizes = [len(self.tokenizer.normalizer.normalize_str(x)) for x in units]
            table = self.normal_prefixes(self.tokenizer.normalizer.normalize_str(part))
            for unit, end in zip(units, accumulate(sizes), strict=True):
                counts += [None] * (len(unit) - 1) + [before + table[end]]
        return counts

    def normal_prefixes(self, normal: str) -> list[int]:
        """Token counts of all prefixes of a normalised text without reserved strings."""
        counts = [0]
        for word, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts += [counts[-1]] * (start + 1 - len(counts))  # white space has no tokens
            before = counts[start]
            if word[0] == "'" and end - start > 1:  # a contraction; cut short, it is an apostrophe and letters
                found = [len(self.tokenizer.encode(normal[start:k], add_special_tokens=False)) for k in range(start + 1, end + 1)]
            else:
                sizes = accumulate(len(x.encode()) for x in normal[start:end])
                table = self.word_prefixes(word)
                found = [table[k] for k in sizes]
            counts += [before + n for n in found]
        return counts + [counts[-1]] * (len(normal) + 1 - len(counts))

    def fitting(self, text: str, stretches: Sequence[str], counts: Sequence[int], limit: int) -> int:
        """Length of the longest prefix with at most ``limit`` tokens that reaches
        no further than into the first stretch that exceeds them."""
        if counts[-1] <= limit:
            return len(text)
        at = bisect_right(counts, limit) - 1
        start = next(islice(_STRETCH.finditer(text), at, None)).start()
        return start + max(k for k, n in enumerate(self.inside(stretches[at])) if n is not None and counts[at] + n <= limit)


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of a tokenizer file, built once in each Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    return PrefixCounter(tokenizer_file)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token count of every text, and how much of it fits into ``limit`` tokens.

    Returns one row per row of ``docs``: the id column, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` and ``fitting_chars`` (length of the longest
    prefix within the limit; see ``PrefixCounter.fitting``).  A null text
    counts as empty; ids may be null or repeat; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_file)
        for batch in batches:
            tokens, fitting = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                stretches, counts = counter.table(text)
                tokens.append(counts[-1])
                fitting.append(counter.fitting(text, stretches, counts, limit))
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            total = pa.array(tokens, pa.int64())
            columns = [batch.column(0), sizes, total, pc.greater(total, limit), pa.array(fitting, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
