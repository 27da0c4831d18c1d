"""Conversations as training examples: one string, its token ids, and which of them to learn from.

A whole conversation is rendered with a template and encoded once. The tokenizer says which
characters each token covers; where these fall into an assistant's text, found by binary search
among the texts' spans, the token is learned. The template's markers are single tokens, so that no
token reaches from a text into what surrounds it.

Texts may hold the markers' strings themselves. They get a backslash after their first character,
and so do strings that look like such an escape, which makes the original text recoverable.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLE = "conv_id long, text string, ids array<int>, learned array<boolean>"
READ = "conv_id long, text string, turns array<struct<role:string,text:string>>, learned array<string>"


@dataclass(frozen=True)
class Template:
    """Markers before a turn's role, between role and text, and after the text. Each has two
    characters or more, and none may begin inside another."""

    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"


class Formatter:
    """Renders, escapes and encodes with a byte-level tokenizer definition and a template."""

    def __init__(self, definition: str, template: Template):
        from tokenizers import AddedToken, Tokenizer

        self.template = template
        self.markers = [template.role, template.text, template.end]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in self.markers])
        controls = sorted({t.content for t in self.tokenizer.get_added_tokens_decoder().values()})
        after, before = (["(?<=" + re.escape(c[0]) + ")" for c in controls], ["(?=" + re.escape(c[1:]) + ")" for c in controls])
        self.plain = re.compile("|".join(a + r"\\*" + b for a, b in zip(after, before)))
        self.escaped = re.compile("|".join(a + r"\\+" + b for a, b in zip(after, before)))

    def escape(self, text: str) -> str:
        return self.plain.sub(lambda slashes: "\\" + slashes[0], text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda slashes: slashes[0][1:], text)

    def render(self, turns: Sequence[tuple[str, str]], learned_roles: Sequence[str]) -> tuple[str, list[tuple[int, int]]]:
        """The conversation's string, and where in it the texts to learn are, in ascending order."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = self.template.role + self.escape(role) + self.template.text, self.escape(text)
            if role in learned_roles:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, self.template.end]
            at += len(head) + len(body) + len(self.template.end)
        return "".join(parts), spans

    def read(self, ids: Sequence[int], learned: np.ndarray) -> tuple[list[tuple[str, str]], list[str]]:
        """(turns, learned texts) from a conversation's token ids and their mask."""
        rendered = self.tokenizer.decode(ids, skip_special_tokens=False)
        turns = [turn.split(self.template.text, 1) for turn in rendered.split(self.template.end)[:-1]]
        edges = np.flatnonzero(np.diff(np.r_[False, learned, False]))
        texts = [self.tokenizer.decode(ids[a:b], skip_special_tokens=False) for a, b in zip(edges[::2], edges[1::2])]
        return ([(self.unescape(head[len(self.template.role):]), self.unescape(text)) for head, text in turns],
                [self.unescape(text) for text in texts])


def tokens_in(offsets: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """For each token (first character, end), whether it shares a character with one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    first, end = np.array(spans).T
    at = np.searchsorted(end, offsets[:, 0], side="right")  # the first span that ends after the token's start
    return (at < len(spans)) & (first[np.minimum(at, len(spans) - 1)] < offsets[:, 1])


def _definition(tokenizer: str | None) -> str:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def format_conversations(turns: DataFrame, tokenizer: str | None = None, template: Template = Template(),
                         learned_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One example per conversation of `turns` (conv_id, turn, role, text): its rendered text, token
    ids, and for each of them whether the loss counts it.

    Turns follow their number, nulls first; those that tie follow role and text, and repeated rows
    are repeated turns. Null roles and texts count as empty, and turns without a conv_id make up one
    conversation. Other columns are ignored. A conversation is one example, so one task renders all of
    it. `tokenizer` is the path of a byte-level BPE definition, by default byte_bpe_50k.json in the
    folder TOKENIZER_DIR names; the markers take the ids after its own.
    """
    definition = _definition(tokenizer)

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        formatter = Formatter(definition, template)
        for batch in batches:
            rows = []
            for key, said in zip(batch["conv_id"], batch["turns"]):
                text, spans = formatter.render([(t["role"], t["text"]) for t in said], learned_roles)
                encoded = formatter.tokenizer.encode(text, add_special_tokens=False)
                rows.append((key, text, encoded.ids, tokens_in(np.array(encoded.offsets).reshape(-1, 2), spans)))
            yield pd.DataFrame(rows, columns=["conv_id", "text", "ids", "learned"]).astype({"conv_id": "Int64"})

    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInPandas(encode, EXAMPLE)


def read_conversations(examples: DataFrame, tokenizer: str | None = None, template: Template = Template()) -> DataFrame:
    """The turns of every example and the texts that its mask covers, decoded from token ids alone.
    Give the tokenizer and template that the examples were made with."""
    definition = _definition(tokenizer)

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        formatter = Formatter(definition, template)
        for batch in batches:
            read = [formatter.read(ids, np.asarray(learned, bool)) for ids, learned in zip(batch["ids"], batch["learned"])]
            turns = [[{"role": role, "text": text} for role, text in said] for said, _ in read]
            yield pd.DataFrame({"conv_id": batch["conv_id"].astype("Int64"), "text": batch["text"], "turns": turns, "learned": [texts for _, texts in read]})

    return examples.select("conv_id", "text", "ids", "learned").mapInPandas(decode, READ)
