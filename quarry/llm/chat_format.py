"""Conversations as token sequences with a loss mask on the assistant's words.

A conversation is rendered whole as

    <|turn|>role<|text|>text<|end|><|turn|>...

The three control strings are tokens of their own, so no token spans a turn's
border.  Inside roles and texts each ``<|`` gets a backslash (``<\\|``, and one
more where backslashes stand already), which :func:`unescaped` takes away again.
The text is encoded once with character offsets; the sorted spans of assistant
texts are intersected with the sorted token spans by binary search.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

CONTROLS = ["<|turn|>", "<|text|>", "<|end|>"]
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
FORMATTED = ("conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
             "loss_mask array<boolean>")
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escaped(column):
    """A text column in which no control string can begin."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def rendered(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted)``: all rows of a conversation ordered by turn, equal turns by role and text.

    A null role or text is empty; repeated rows are repeated turns."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    one = lambda t: F.concat(F.lit(CONTROLS[0]), escaped(t.role), F.lit(CONTROLS[1]), escaped(t.text),
                             F.lit(CONTROLS[2]))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t")) \
        .select("conv_id", F.array_join(F.transform("t", one), "").alias("formatted"))


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span; both token borders and spans ascend."""
    edges = np.array(spans, dtype=np.int64).reshape(-1, 2)
    first = np.searchsorted(ends, edges[:, 0], side="right")
    last = np.searchsorted(starts, edges[:, 1], side="left")
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    full = last > first
    np.add.at(steps, first[full], 1)
    np.add.at(steps, last[full], -1)
    return np.cumsum(steps[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its rendering, token ids, their character spans and the loss mask.

    ``tokenizer_file`` is a byte-level vocabulary in the ``tokenizers`` format,
    by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    ship_package(turns.sparkSession)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.add_special_tokens(CONTROLS)
        for batch in batches:
            out = []
            for conv_id, text in zip(batch.conv_id, batch.formatted):
                coded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(coded.offsets, dtype=np.int32).reshape(-1, 2)
                spans = [m.span(2) for m in TURN.finditer(text) if m[1] == learn_from]
                out.append((conv_id, text, np.array(coded.ids, dtype=np.int32), offsets[:, 0], offsets[:, 1],
                            loss_mask(offsets[:, 0], offsets[:, 1], spans)))
            yield pd.DataFrame(out, columns=[*batch.columns, "token_ids", "token_starts", "token_ends", "loss_mask"]) \
                .astype({"conv_id": "Int64"})

    return rendered(turns).mapInPandas(encode, FORMATTED)


def learnt_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The text under each run of masked tokens, without escapes."""
    edge = np.diff(np.concatenate(([0], np.asarray(mask, dtype=np.int8), [0])))
    return [unescaped(text[starts[a]:ends[b - 1]]) for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under the loss mask, both read from the formatted rows."""
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                turns = [(unescaped(a), unescaped(b)) for a, b in TURN.findall(r.formatted)]
                learnt = "".join(learnt_texts(r.formatted, r.token_starts, r.token_ends, r.loss_mask))
                out.append((r.conv_id, len(turns), _sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(learnt), _sha(learnt),
                            len(r.formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(read, READ_BACK)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
