"""Chat formatting as prefix trees: conversations that begin alike share their first turns.

Conversations are sorted by their turns, so those with equal beginnings are
neighbours, and written depth-first into training sequences of at most
``capacity`` code points. Within a sequence every shared turn appears once.
Each turn (node) carries the position its first code point has in its own
conversation, and the intervals of the sequence it may attend to: exactly its
ancestors. A beginning that very many conversations share continues in further
sequences, which repeat it once each, so no sequence or task grows with its
popularity.

The template is ``<|role|>text<|end|>``. Backslashes and ``<|`` inside roles
and texts are escaped with a backslash, so control strings in a text stay text
and the original can be restored. The loss mask covers assistant texts alone.

Defined cases: a missing role or text is empty. Turns are ordered by turn
number, missing ones first, then role and text; repeated rows are repeated
turns. Rows without a conversation id form one conversation. A conversation
longer than the capacity gets a sequence of its own and stays whole. An empty
table gives no sequences. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
#: Bytes of a turn's key in the sort path; keys cover all earlier turns.
KEY = 12
#: Keys that take part in the splitters of the sort; the conversation id follows.
SPLIT_KEYS = 8

SEQUENCES = """task int, nth int, text string,
 nodes array<struct<start: long, stop: long, position: long, loss_start: long, loss_stop: long, attends: array<struct<start: long, stop: long>>>>,
 conversations array<struct<conv_id: {id}, leaf: int>>"""


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _path(turns: list) -> bytes:
    """Keys of all turns in a row; conversations with equal beginnings have equal beginnings here."""
    keys, last = [], b""
    for t in turns:
        last = blake2b(last + f"{len(t['role'])} {t['role']}{t['text']}".encode("utf-8", "surrogatepass"), digest_size=KEY).digest()
        keys.append(last)
    return b"".join(keys)


class _Sequence:
    """One training sequence under construction."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.stack: list[tuple[bytes, int]] = []  # key and node of every turn of the latest conversation

    def shared(self, keys: list[bytes]) -> int:
        n = 0
        while n < min(len(keys), len(self.stack)) and self.stack[n][0] == keys[n]:
            n += 1
        return n

    def add(self, name: object, keys: list[bytes], turns: list, marked: list[str], depth: int) -> None:
        del self.stack[depth:]
        for key, turn, text in zip(keys[depth:], turns[depth:], marked[depth:], strict=True):
            above = self.nodes[self.stack[-1][1]] if self.stack else None
            attends = [] if above is None else [dict(a) for a in above["attends"]]
            if above is not None:
                if attends and attends[-1]["stop"] == above["start"]:
                    attends[-1]["stop"] = above["stop"]
                else:
                    attends.append({"start": above["start"], "stop": above["stop"]})
            stop, ends = self.size + len(text), self.size + len(text) - len(END)
            begins = self.size + len(escape(turn["role"])) + 4 if turn["role"] == "assistant" else ends
            self.stack.append((key, len(self.nodes)))
            self.nodes.append({"start": self.size, "stop": stop, "position": sum(a["stop"] - a["start"] for a in attends),
                               "loss_start": begins, "loss_stop": ends, "attends": attends})
            self.text.append(text)
            self.size = stop
        self.conversations.append({"conv_id": name, "leaf": self.stack[-1][1]})


def format_conversations(rows: DataFrame, capacity: int = 1 << 16, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The training sequences of all conversations, one row each, with the columns of SEQUENCES."""
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    whole = rows.select(F.col(id_column).alias("conv_id"), turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    @F.pandas_udf("binary")
    def path(turns: pd.Series) -> pd.Series:
        return turns.map(_path)

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, nth, current = TaskContext.get().partitionId(), 0, _Sequence()

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"task": [task], "nth": [nth], "text": ["".join(current.text)], "nodes": [current.nodes],
                                 "conversations": [current.conversations]})

        for batch in batches:
            for name, turns, path in zip(batch["conv_id"], batch["turns"], batch["path"], strict=True):
                keys = [path[i : i + KEY] for i in range(0, len(path), KEY)]
                marked = [f"<|{escape(t['role'])}|>{escape(t['text'])}{END}" for t in turns]
                depth = current.shared(keys)
                if current.nodes and current.size + sum(map(len, marked[depth:])) > capacity:
                    yield closed()
                    nth, current, depth = nth + 1, _Sequence(), 0
                current.add(None if pd.isna(name) else name, keys, turns, marked, depth)
        if current.nodes:
            yield closed()

    order = [F.substring("path", 1, KEY * SPLIT_KEYS), F.col("conv_id")]
    ordered = whole.withColumn("path", path("turns")).repartitionByRange(*order).sortWithinPartitions("path", "conv_id")
    return ordered.mapInPandas(sequences, SEQUENCES.format(id=rows.schema[id_column].dataType.simpleString()))


def restore_conversations(sequences: DataFrame) -> DataFrame:
    """Every conversation as its own attention sees it: conv_id, turns (role, text, in_loss), formatted_chars."""
    name = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, nodes, conversations in zip(batch["text"], batch["nodes"], batch["conversations"], strict=True):
                begins = {n["start"]: n for n in nodes}
                out = []
                for c in conversations:
                    leaf, turns, chars = nodes[c["leaf"]], [], 0
                    for part in [*leaf["attends"], leaf]:
                        at = part["start"]
                        while at < part["stop"]:
                            node = begins[at]
                            role, _, rest = text[node["start"] + 2 : node["stop"] - len(END)].partition("|>")
                            masked = text[node["loss_start"] : node["loss_stop"]]
                            turns.append({"role": unescape(role), "text": unescape(rest), "in_loss": unescape(masked)})
                            chars, at = chars + node["stop"] - node["start"], node["stop"]
                    out.append((c["conv_id"], turns, chars))
                yield pd.DataFrame(out, columns=["conv_id", "turns", "formatted_chars"])

    return sequences.mapInPandas(
        restored, f"conv_id {name}, turns array<struct<role: string, text: string, in_loss: string>>, formatted_chars long")
