"""BPE encoding and decoding of whole documents.

A text is normalised and cut into pre-tokens by the tokenizer's own rules. Each pre-token is
merged here: a heap holds the candidate merges by rank and position, the symbols form a
doubly linked list, and heap entries whose symbols have changed meanwhile are skipped. Decoding joins the vocabulary strings of the ids."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from silicast.llm.common import Memo, documents

WORD_TOKENIZER = "word_bpe_49k.json"
#: Texts whose ids and decoded texts a task holds at a time.
ROWS_AT_ONCE = 500

#: Python's split() also cuts at these four, which the tokenizer's patterns don't count as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

#: What every word-based tokenizer file here cuts into the word and the marks.
WORD_AND_MARKS = re.compile(r"([a-z]*)([!-&(-/:-@\[-`{-~]*)")

#: Texts of ASCII and Latin-1 letters, digits, white space and punctuation. They are in normal form, and
#: what counts as a letter or digit in them can be written out.
PLAIN = re.compile("[\t-\r -~À-ÖØ-öø-ÿ‐-‧]*")
PLAIN_CLASSES = {r"\p{L}": "a-zß-öø-ÿ", r"\p{N}": "0-9"}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chunks(text: str | None) -> list[str]:
    """The parts of a text between white space."""
    if not text:
        return []
    if SEPARATORS.search(text):
        return [part for part in WHITE_SPACE.split(text) if part]
    return text.split()


class MergeTable:
    """Vocabulary and merge ranks of a word-based BPE tokenizer file, whose pre-tokens
    never span white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        #: For a pair of ids, the rank of its merge above the lower 32 bits and the merged id in them.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((self.vocabulary[left], self.vocabulary[right]),
                                   rank << 32 | self.vocabulary[left + right])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {number: string for string, number in (self.vocabulary | self.special).items()}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._plain_pre_tokens = self._plain_pattern(spec["pre_tokenizer"])
        # Only the file's rules for cutting texts are needed from the library, not its own copy of the vocabulary.
        model |= {"vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": []}))

    @staticmethod
    def _plain_pattern(rules: dict) -> re.Pattern | None:
        """The file's own pattern of pre-tokens, for plain lower-case texts; none if it cuts in another way."""
        first = rules.get("pretokenizers", [rules])[0]
        if first["type"] != "Split" or not first["invert"] or "Regex" not in first["pattern"]:
            return None
        pattern = first["pattern"]["Regex"]
        for name, letters in PLAIN_CLASSES.items():
            pattern = pattern.replace(name, letters)
        return None if r"\p" in pattern else re.compile(pattern)

    def parts(self, text: str | None) -> list[str]:
        """A text cut into parts that can be encoded one by one: a plain text into its pre-tokens,
        which recur most, any other at white space."""
        if text and self._plain_pre_tokens and PLAIN.fullmatch(text) and not any(x in text for x in self.special):
            return self._plain_pre_tokens.findall(text.lower())
        return chunks(text)

    def pre_tokens(self, chunk: str) -> list[str]:
        """Pre-tokens of a piece without special strings, in the vocabulary's byte alphabet.

        Most pieces are ASCII letters with punctuation behind them, which all word-based
        tokenizer files cut in two; the others go through the rules of the file."""
        if simple := WORD_AND_MARKS.fullmatch(chunk.lower() if chunk.isascii() else chunk):
            return [x for x in simple.groups() if x]
        plain = self._rules.normalizer.normalize_str(chunk) if self._rules.normalizer else chunk
        return [piece for piece, _ in self._rules.pre_tokenizer.pre_tokenize_str(plain)]

    def merge(self, pre_token: str) -> list[int]:
        """Ids of one pre-token."""
        merges, id_of = self.merges, self.vocabulary.get
        symbols = [*map(id_of, pre_token[:-1]), id_of(pre_token[-1] + self.word_end)]
        if None in symbols:
            symbols = [x for x in symbols if x is not None]
        size = len(symbols)
        # The list ends with a symbol that merges with nothing. Merged symbols become such ones too.
        symbols.append(-1)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        # A heap entry is one number: the merge, by rank, then the place of its left symbol.
        bits = size.bit_length()
        heap = [found << bits | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := merges.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            merge, left = entry >> bits, entry & ((1 << bits) - 1)
            right = after[left]
            if merges.get((symbols[left], symbols[right])) != merge:
                continue
            merged = merge & 0xFFFFFFFF
            symbols[left], symbols[right] = merged, -1
            after[left] = following = after[right]
            before[following], previous = left, before[left]
            if (found := merges.get((merged, symbols[following]))) is not None:
                heapq.heappush(heap, found << bits | left)
            if (found := merges.get((symbols[previous], merged))) is not None:
                heapq.heappush(heap, found << bits | previous)
        return [x for x in symbols if x >= 0]

    def pieces(self, chunk: str) -> list[str]:
        """The chunk cut at special strings, which keep their own pieces."""
        if not any(special in chunk for special in self.special):
            return [chunk]
        return [x for x in self._special_pattern.split(chunk) if x]

    def encode_part(self, chunk: str) -> bytes:
        """Ids of a part without white space, as 32-bit integers."""
        if chunk.isalpha():
            return array("i", [x for word in self.pre_tokens(chunk) for x in self.merge(word)]).tobytes()
        ids = array("i")
        for piece in self.pieces(chunk):
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                ids.extend(x for word in self.pre_tokens(piece) for x in self.merge(word))
        return ids.tobytes()

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text."""
        return array("i", b"".join(map(self.encode_part, self.parts(text)))).tolist()

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, one space between two, as the tokenizer file
        names no decoder of its own."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    """The table of a file, loaded once in each Python process."""
    return MergeTable(path)


@lru_cache(maxsize=2)
def _coded_parts(path: str) -> Memo:
    return Memo(merge_table(path).encode_part, limit=250_000)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text",
                      ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds to each row the token ids of its whole text and the text decoded from them.

    Null and empty texts give no ids and an empty text. Rows that repeat are encoded each;
    columns named like the two new ones are replaced, all others stay."""

    kept = [field for field in docs.schema if field.name not in (ids, decoded)]
    schema = StructType([*kept]).add(ids, ArrayType(IntegerType())).add(decoded, StringType())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, memo = merge_table(tokenizer_path), _coded_parts(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [array("i", b"".join(map(memo.__getitem__, table.parts(value)))) for value in part["_text"].to_pylist()]
                ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
                numbers = pa.array(memoryview(b"".join(found)).cast("i"), pa.int32())
                strings = pa.array(map(table.decode, found), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(part[field.name] for field in kept), pa.ListArray.from_arrays(ends, numbers), strings], schema.names)

    return docs.select(*[F.col(field.name) for field in kept], F.col(text).alias("_text")).mapInArrow(coded, schema)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of token ids, and digests of the ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, data_dir).select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
