"""Byte-level BPE token ids, and back to bytes, with recursive SQL inside each partition.

A task opens one in-memory DuckDB with the merge table: which two tokens give which
third one, whose id is the rank of the merge.  A word starts as one row per byte.  Each
step of the recursion joins neighbouring tokens with the merge table and contracts the
leftmost pair of lowest rank in every word; words without a pair drop out with the rows
they have.  Decoding joins ids with their bytes and aggregates them in order.

Words repeat, so a task encodes each one once and remembers it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import small_batches
from keyrank.llm.words import chunks

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The rows that each word had after its last step.
_LAST_ROWS = """
SELECT word, place, id, step FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step) ORDER BY word, place
"""

# A row knows the token after it, so a step only has to look at the pair it contracts.
CONTRACT_LEFTMOST_PAIR_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT word, place, id, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place, 0 AS step
    FROM letters WINDOW w AS (PARTITION BY word ORDER BY place)
    UNION ALL
    (WITH best AS MATERIALIZED (
        SELECT word, min(struct_pack(rank, place, next_place)) AS pair
        FROM steps JOIN merges ON first = id AND second = next_id
        WHERE step < $steps GROUP BY word
    )
    SELECT s.word, s.place,
           if(s.place = pair.place, pair.rank, s.id),
           CASE WHEN s.place = pair.place THEN taken.next_id WHEN s.next_place = pair.place THEN pair.rank ELSE s.next_id END,
           if(s.place = pair.place, taken.next_place, s.next_place),
           s.step + 1
    FROM steps s JOIN best USING (word)
    LEFT JOIN steps taken ON taken.word = s.word AND taken.place = pair.next_place AND s.place = pair.place
    WHERE s.place <> pair.next_place)
)
{_LAST_ROWS}"""

# For long words: all pairs of the lowest rank in one step, from the left.  That gives the
# same tokens, because in a trained vocabulary a contraction never opens a pair of lower
# rank.  Equal pairs in a row overlap, so every second one is contracted.
CONTRACT_EQUAL_PAIRS_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT word, place, id, 0 AS step FROM letters
    UNION ALL
    SELECT word, place, id, step + 1
    FROM (
        SELECT word, place, step, if(joins, rank, id) AS id, lag(joins, 1, false) OVER (PARTITION BY word ORDER BY place) AS taken
        FROM (
            SELECT *, rank IS NOT DISTINCT FROM lowest
                AND (nth - coalesce(max(nth) FILTER (rank IS DISTINCT FROM lowest) OVER (PARTITION BY word ORDER BY place), 0)) % 2 = 1 AS joins
            FROM (
                SELECT word, place, id, step, nth, rank, min(rank) OVER (PARTITION BY word) AS lowest
                FROM (
                    SELECT *, lead(id) OVER w AS next_id, row_number() OVER w AS nth
                    FROM steps WHERE step < $steps WINDOW w AS (PARTITION BY word ORDER BY place)
                ) LEFT JOIN merges ON first = id AND second = next_id
            )
            WHERE lowest IS NOT NULL
        )
    )
    WHERE NOT taken
)
{_LAST_ROWS}"""

DECODE_SQL = "SELECT text, string_agg(bytes, '' ORDER BY place) AS hex FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text"


class BytePairs:
    """Encoder and decoder for the ranks in a ``.tiktoken`` file."""

    _ROWS = 1 << 21  # rows that one recursion may add up to
    _LONG = 64  # letters
    _REMEMBERED = 500_000

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        parts = [(ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t))]
        first, second, rank = zip(*[p for p in parts if p[0] is not None and p[1] is not None], strict=True)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "700MB", "temp_directory": ""})
        self._table("merges", first=first, second=second, rank=rank)
        self._table("vocabulary", id=list(ranks.values()), bytes=[token.hex() for token in ranks])
        self.letter = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table({k: pa.array(v, pa.string() if k == "bytes" else pa.int32()) for k, v in columns.items()}))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")

    def _learn(self, words: list[str]) -> None:
        """Encode words, the longest one last, and remember them."""
        contract = CONTRACT_LEFTMOST_PAIR_SQL if len(words[-1]) <= self._LONG else CONTRACT_EQUAL_PAIRS_SQL
        data = [word.encode() for word in words]
        sizes = np.array([len(d) for d in data])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ids = self.letter[np.frombuffer(b"".join(data), np.uint8)]
        place = np.arange(len(ids), dtype=np.int32)
        while len(word):
            steps = max(1, self._ROWS // len(word))
            self.db.register("letters", pa.table({"word": word, "place": place, "id": ids}))
            rows = self.db.execute(contract, {"steps": steps}).fetchnumpy()
            word, place, ids = rows["word"], rows["place"], rows["id"].astype("<u4")
            done = rows["step"] < steps
            edges = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if done[a]:
                    self.known[words[word[a]]] = ids[a:b].tobytes()
            word, place, ids = word[~done], place[~done], ids[~done].astype(np.int32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = [self.split.findall(text) for text in texts]
        if len(self.known) > self._REMEMBERED:
            # Common words were met early, so the later half is forgotten.
            self.known = dict(islice(self.known.items(), self._REMEMBERED // 2))
        new = sorted({word for text in words for word in text} - self.known.keys(), key=len)
        # Words of similar length finish together; the long ones have few others to wait for.
        start = held = 0
        for end, word in enumerate(new, 1):
            held += len(word)
            if held > self._ROWS // 16 or end == len(new) or len(word) <= self._LONG < len(new[end]):
                self._learn(new[start:end])
                start, held = end, 0
        return [b"".join(map(self.known.__getitem__, text)) for text in words]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = [len(i) // 4 for i in ids]
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.db.register("tokens", pa.table({"text": text, "place": np.arange(len(flat)), "id": flat}))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [bytes.fromhex(found.get(i, "")) for i in range(len(ids))]


_opened: dict[str, BytePairs] = {}


def _byte_pairs(path: str) -> BytePairs:
    if path not in _opened:
        _opened[path] = BytePairs(path)
    return _opened[path]


def encode_texts(docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and token_ids, the ids of the whole text as
    little-endian 32-bit integers.

    ``ranks_file`` is a path that every executor can read.  Text that looks like a
    special token is encoded as ordinary text.  NULL and empty texts have no ids.  Rows
    are encoded one by one, also those that share an id or have none.  Further columns
    of ``docs`` are not read.  A single word of very many different letters takes the
    longest, with a step for every pair it holds.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(ranks_file)
        for batch in small_batches(batches):
            at = 0
            for part in chunks([t or b"" for t in batch.column(1).to_pylist()]):
                ids = pairs.encode([t.decode() for t in part])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])
                at += len(part)

    base = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    return base.mapInArrow(encode, "doc_id long, token_ids binary")


def decode_tokens(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of :func:`encode_texts` with a further column ``decoded``: the bytes of
    the text.  Ids may end inside a character, so these need not be valid UTF-8."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(ranks_file)
        for batch in small_batches(batches):
            at = 0
            for part in chunks(batch.column(1).to_pylist()):
                doc, ids = (batch.column(i).slice(at, len(part)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([doc, ids, pa.array(pairs.decode(part), pa.binary())], ["doc_id", "token_ids", "decoded"])
                at += len(part)

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, decoded binary")
