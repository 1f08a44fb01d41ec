"""SentencePiece encoding and decoding as a relational lattice.

A text's words, each with all spaces before it, fall into parts that no piece
crosses.  Each common part is cut into all substrings up to the longest piece; a
join with the piece table leaves the lattice's edges, and a fold over them picks the
path of the best total score.  This table of paths has a fixed number of rows, so every
task gets it whole and texts stay where they are.  Parts that are rare or long are
solved by the same rule where they occur.
For a unigram model the path is the one SentencePiece chooses.  A BPE model only
ranks its pieces; they are scored as if their frequency fell with the rank, which
may cut a word otherwise than the merges do.
Characters without a piece become byte pieces, so decoding returns every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

SPACE = "▁"  # how pieces write a space
COMMON = 100_000  # parts whose paths every task gets
RARE = 300_000  # parts, and words, whose paths a task keeps for their next occurrence
LONGEST_PART = 256  # longer parts are always solved where they occur
ROWS = 500  # texts handled at once
UNKNOWN_SCORE = -1e6  # of a character that only byte pieces can write
_PARTS = re.compile(r"[^\W\d_]+|[\W\d_]+")


def read_pieces(model_file: str) -> list[tuple[int, str, float, int]]:
    """(id, piece, score, byte) of a model; byte is -1 except for byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = []
    for i in range(model.get_piece_size()):
        if not (model.is_unknown(i) or model.is_control(i) or model.is_unused(i)):
            piece = model.id_to_piece(i)
            rows.append((i, piece, model.get_score(i), int(piece[3:5], 16) if model.is_byte(i) else -1))
    if all(score == round(score) for _, _, score, _ in rows):  # negative ranks of merges
        rows = [(i, piece, -math.log(2 - score), byte) for i, piece, score, byte in rows]
    return rows


def parts_of(word: str) -> list[str]:
    """A word's runs of letters and of other characters; the spaces before it lead the first."""
    if word.isalpha():  # most words are letters, or letters and a stop
        return [SPACE + word]
    if word[:-1].isalpha():
        return [SPACE + word[:-1], word[-1]]
    bare = word.lstrip(" ")
    first, *others = _PARTS.findall(bare) or [""]
    return [SPACE * (1 + len(word) - len(bare)) + first, *others]


def best_paths(parts: DataFrame, pieces: list[tuple[int, str, float, int]]) -> DataFrame:
    """``part`` and the ``ids`` of its best path through the lattice of pieces.

    Equal scores are settled for the longer last piece.
    """
    spark = parts.sparkSession
    table = spark.createDataFrame([p[:3] for p in pieces if p[3] < 0], "id int, piece string, score double")
    longest = max(len(p[1]) for p in pieces if p[3] < 0)
    first_byte = min(p[0] for p in pieces if p[3] == 0)
    n = F.length("part")
    substrings = (
        parts.select("part", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
        .select("part", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), n - F.col("start")))).alias("size"))
        .select("part", "start", (F.col("start") + F.col("size")).alias("end"),
                F.substring("part", F.col("start") + 1, F.col("size")).alias("piece")))
    # The piece table's size is the model's, whatever the data.
    edges = substrings.join(F.broadcast(table), "piece", "left").where(
        F.col("id").isNotNull() | (F.col("end") == F.col("start") + 1))
    lattice = edges.groupBy("part").agg(F.sort_array(F.collect_list(F.struct(
        "end", "start", F.coalesce("id", F.lit(-1)).alias("id"),
        F.coalesce("score", F.lit(UNKNOWN_SCORE)).alias("score")))).alias("edges"))

    def step(best, edge):
        score = F.get(best, edge["start"])["score"] + edge["score"]
        new = F.array(F.struct(score.alias("score"), edge["start"].alias("start"), edge["id"].alias("id")))
        return F.when(F.size(best) == edge["end"], F.concat(best, new)).when(
            score > F.get(best, edge["end"])["score"], F.concat(F.slice(best, 1, edge["end"]), new)).otherwise(best)

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(-1).alias("start"), F.lit(-1).alias("id")))
    folded = lattice.select("part", F.aggregate("edges", start, step).alias("best"))

    def back(state, _):
        node = F.get(F.col("best"), state["at"])
        octets = F.hex(F.encode(F.substring("part", state["at"], F.lit(1)), "UTF-8"))
        as_bytes = F.transform(F.sequence(F.lit(1), (F.length(octets) / 2).cast("int")), lambda i: (
            F.conv(F.substring(octets, (2 * i - 1).cast("int"), F.lit(2)), 16, 10).cast("int") + first_byte))
        ids = F.when(node["id"] >= 0, F.array(node["id"])).otherwise(as_bytes)
        return F.when(state["at"] > 0, F.struct(
            node["start"].alias("at"), F.concat(ids, state["ids"]).alias("ids"))).otherwise(state)

    last = F.struct((F.size("best") - 1).alias("at"), F.array().cast("array<int>").alias("ids"))
    return folded.select("part", F.aggregate("best", last, back, lambda s: s["ids"]).alias("ids"))


def scores_of_starts(table: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Each piece's score, and minus infinity for what only begins a piece."""
    starts = {piece[:n]: -math.inf for piece in table for n in range(1, len(piece))}
    return starts | {piece: score for piece, (_, score) in table.items()}


def best_path(part: str, table: dict[str, tuple[int, float]], longest: int, first_byte: int,
              known: dict[str, float] | None = None) -> list[int]:
    """The ids that ``best_paths`` gives for one part, in time that grows with its length.

    ``known`` is ``scores_of_starts(table)``, for callers that solve many parts.
    """
    known, size = known or scores_of_starts(table), len(part)
    # Of each place: the best score up to it, and where its last piece begins.
    scores, starts = [0.0] + [-math.inf] * size, [0] * (size + 1)
    for start, before in enumerate(scores):
        for end in range(start + 1, min(start + longest, size) + 1):
            own = known.get(part[start:end])
            if own is None:  # nor does any piece begin so
                break
            if before + own > scores[end]:
                scores[end], starts[end] = before + own, start
        if start < size and part[start] not in table and before + UNKNOWN_SCORE > scores[start + 1]:
            scores[start + 1], starts[start + 1] = before + UNKNOWN_SCORE, start
    ids, at = [], len(part)
    while at:
        piece = part[starts[at]: at]
        ids.extend([table[piece][0]] if piece in table else [first_byte + b for b in reversed(piece.encode())])
        at = starts[at]
    return ids[::-1]


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text's words, with all spaces before them but one."""
    texts = pc.fill_null(texts, "")
    mark = next(c for c in map(chr, range(0xD800)) if c != "\\" and not pc.any(pc.match_substring(texts, c)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", rf"\1{mark}"), mark)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            yield b.slice(at, ROWS)


def _strings(values: pa.Array) -> list[str]:
    """Many times faster than ``to_pylist``, which makes a scalar of each value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def common_parts(docs: DataFrame) -> DataFrame:
    """The ``part`` values that occur most often, ``COMMON`` at most."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            counts, found = Counter(), _words(b["text"]).flatten().value_counts()
            # What is seen once in many texts is not common.
            found = found.filter(pc.greater(found.field(1), 1))
            for word, n in zip(_strings(found.field(0)), found.field(1).to_pylist()):
                for part in parts_of(word):
                    counts[part] += n
            often = {part: n for part, n in counts.items() if len(part) <= LONGEST_PART}
            yield pa.RecordBatch.from_arrays([pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], ["part", "n"])

    return docs.select("text").mapInArrow(task, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "part").limit(COMMON).select("part")


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the piece ``ids`` of every row's whole text.

    A null text has null ids, an empty text none.  Repeated rows are encoded one
    by one; other columns are ignored; an empty table gives an empty result.
    """
    pieces = read_pieces(model_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # At most COMMON rows, whatever the size of the documents.
    paths = docs.sparkSession.sparkContext.broadcast(best_paths(settled(common_parts(docs)), pieces).toArrow())
    table = {piece: (i, score) for i, piece, score, byte in pieces if byte < 0}
    longest, first_byte = max(map(len, table)), min(i for i, _, _, byte in pieces if byte == 0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = {part: np.array(ids, "int32").tobytes() for part, ids in zip(*(c.to_pylist() for c in paths.value.columns))}
        rare, spelled, known = {}, {}, scores_of_starts(table)

        def ids_of(part: str) -> bytes:
            found = common.get(part) or rare.get(part)
            if found is None:
                found = rare[part] = np.array(best_path(part, table, longest, first_byte, known), "int32").tobytes()
            return found

        def ids_of_word(word: str) -> bytes:
            found = spelled[word] = b"".join(map(ids_of, parts_of(word)))
            return found

        for b in _slices(batches):
            for kept in (rare, spelled):
                if len(kept) > RARE:
                    kept.clear()
            words = _words(b["text"])
            coded = words.flatten().dictionary_encode()
            names = [spelled.get(w) or ids_of_word(w) for w in _strings(coded.dictionary)]
            ends = lambda lengths: np.append(0, np.cumsum(lengths)).astype("int32")
            spellings = pa.ListArray.from_arrays(
                pa.array(ends([len(n) // 4 for n in names])), pa.array(np.frombuffer(b"".join(names), "int32")))
            # An empty text has one empty word, which stands for no pieces.
            filled, sizes = pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy() > 0, words.value_lengths().to_numpy()
            ids = spellings.take(coded.indices.filter(pa.array(np.repeat(filled, sizes))))
            last = ends(ids.value_lengths().to_numpy())[ends(np.where(filled, sizes, 0))]
            lists = pa.ListArray.from_arrays(pa.array(last), ids.flatten(), mask=b["text"].is_null())
            yield pa.RecordBatch.from_arrays([b["doc_id"], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids spell.

    Null ids give a null text; ids that spell nothing, such as control pieces, are skipped.
    """
    octets = {i: bytes([byte]) if byte >= 0 else piece.replace(SPACE, " ").encode()
              for i, piece, _, byte in read_pieces(model_file)}
    # One literal, so that Spark splits it once and not for each row.
    table = F.split(F.lit(",".join(octets.get(i, b"").hex() for i in range(max(octets) + 1))), ",")
    spelled = F.unhex(F.array_join(F.transform("ids", lambda i: F.get(table, i)), ""))
    text = F.make_valid_utf8(spelled.cast("string"))
    return encoded.select("doc_id", "ids", F.substring(text, 2, 2**31 - 1).alias("text"))  # no leading space
