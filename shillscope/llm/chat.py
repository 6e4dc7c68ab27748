"""Chat training packs in which conversations with the same first turns share them.

Conversations are walked in the order of a prefix tree: sorted by their turns, each one
only adds the turns that the one before it does not have. A pack holds the tokens of the
added turns once, each token's position in its own conversation, and for each turn the
spans of the earlier turns it may attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shillscope.llm.batches import pieces
from shillscope.llm.byte_bpe import codec

#: Tokens and conversations from which a pack is closed; one conversation always stays whole.
PACK_TOKENS, PACK_CONVERSATIONS = 16_384, 512

#: Strings that steer a model and must not come from a text: <| |> <s> </s> [INST] [/INST].
#: Each is told by its last character; a backslash counts as one too.
CONTROL = re.compile(r"\\|(?<=<)\||(?<=\|)>|(?<=<s)>|(?<=</s)>|(?<=\[INST)\]|(?<=\[/INST)\]")
TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.DOTALL)

TURNS = "turns array<struct<start int, text_start int, text_end int, end int, parent int, first_position int, loss boolean, attends array<struct<start int, end int>>>>"
PACK = f"token_ids array<int>, position_ids array<int>, {TURNS}, conversations array<struct<conv_id long, last_turn int>>"


def escape(text: str) -> str:
    """text with a backslash inside each control string, and each backslash doubled."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def by_conversation(conversations: DataFrame) -> DataFrame:
    """conv_id, its turns in order, and path: one hash per turn, to sort by.

    Rows of one turn number keep all their texts, in text order; null roles and texts
    count as empty, and null turn numbers come first.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = conversations.select("conv_id", F.struct("turn", text("role"), text("text")).alias("row")).groupBy("conv_id")
    rows = rows.agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.withColumn("path", F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"])))


class Pack:
    """Tokens and turns gathered for one training sequence."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []

    def add(self, ids: list[list[int]], parent: int, loss: bool) -> int:
        """Append a turn, given as header, text and end tokens, below its parent turn."""
        start, above = len(self.tokens), self.turns[parent] if parent >= 0 else None
        attends = [dict(x) for x in above["attends"]] if above else []
        if above and attends and attends[-1]["end"] == above["start"]:
            attends[-1]["end"] = above["end"]
        elif above:
            attends.append({"start": above["start"], "end": above["end"]})
        first = sum(x["end"] - x["start"] for x in attends)
        for part in ids:
            self.tokens += part
        end = len(self.tokens)
        self.positions += range(first, first + end - start)
        text_start = start + len(ids[0])
        self.turns.append(
            dict(start=start, text_start=text_start, text_end=text_start + len(ids[1]), end=end, parent=parent, first_position=first, loss=loss, attends=attends)
        )
        return len(self.turns) - 1

    def row(self) -> list:
        return [np.array(self.tokens, np.int32), np.array(self.positions, np.int32), self.turns, self.conversations]


def format_conversations(conversations: DataFrame, ranks_path: str) -> DataFrame:
    """Packs of all conversations, with assistant texts marked for loss.

    Each conversation is whole in one pack. A shared turn stands once per pack, however
    many conversations continue it; equal conversations share all their turns.
    """
    ordered = by_conversation(conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = T.StructType.fromDDL(PACK)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks_path).encode
        pack, path = Pack(), []  # path: the last conversation's turns and their places in the pack
        made: list[list] = []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made) if made else [[]] * 4, arrow)], schema=arrow)

        for batch in batches:
            for part in pieces(batch):
                for conv_id, rows in zip(part.column("conv_id").to_pylist(), part.column("rows").to_pylist()):
                    turns = [(r["role"], r["text"]) for r in rows]
                    if pack.conversations and (len(pack.tokens) >= PACK_TOKENS or len(pack.conversations) >= PACK_CONVERSATIONS):
                        made.append(pack.row())
                        pack, path = Pack(), []
                        if len(made) >= 16:
                            yield out()
                            made = []
                    same = 0
                    while same < min(len(path), len(turns)) and path[same][0] == turns[same]:
                        same += 1
                    del path[same:]
                    for role, text in turns[same:]:
                        ids = [encode(f"<|{escape(role)}|>"), encode(escape(text)), encode("</s>")]
                        path.append(((role, text), pack.add(ids, path[-1][1] if path else -1, role == "assistant")))
                    pack.conversations.append({"conv_id": conv_id, "last_turn": path[-1][1]})
        if pack.conversations:
            made.append(pack.row())
        yield out()

    return ordered.select("conv_id", "rows").mapInArrow(run, schema)


READ = "conv_id long, formatted string, turns array<struct<role string, text string>>, loss_text string"


def read_packs(packs: DataFrame, ranks_path: str) -> DataFrame:
    """Each packed conversation as a model sees it: formatted text, turns, text under loss."""
    schema = T.StructType.fromDDL(READ)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = lambda ids: codec(ranks_path).decode(ids).decode()
        for batch in batches:
            for part in pieces(batch, 8):
                made = []
                for tokens, turns, conversations in zip(*(part.column(n).to_pylist() for n in ("token_ids", "turns", "conversations"))):
                    for conversation in conversations:
                        last = turns[conversation["last_turn"]]
                        seen = last["attends"] + [last]
                        text = decode([t for x in seen for t in tokens[x["start"] : x["end"]]])
                        loss, at = [], conversation["last_turn"]
                        while at >= 0:
                            turn = turns[at]
                            if turn["loss"]:
                                loss.append(unescape(decode(tokens[turn["text_start"] : turn["text_end"]])))
                            at = turn["parent"]
                        said = [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)]
                        made.append((conversation["conv_id"], text, said, "".join(reversed(loss))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made) if made else [[]] * 4, arrow)], schema=arrow)

    return packs.mapInArrow(run, schema)


def format_report(conversations: DataFrame, ranks_path: str) -> DataFrame:
    """Per conversation, read back from its pack: turns, text under loss, formatted size."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_packs(format_conversations(conversations, ranks_path), ranks_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
