"""Format conversations for fine-tuning, with a loss mask aligned to tokens by byte offsets.

Each conversation is rendered in full and tokenized once, so the tokens match those seen at inference.
The byte spans of assistant messages are then mapped to token spans by binary search.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are special
tokens, so no token crosses a message boundary. ``<|`` is escaped in roles and texts to prevent them
from injecting a marker and forging a turn.
"""

import re
from base64 import b64decode
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, sort_array, struct

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.llm.batches import map_batches, lengths_to_offsets, struct_array
from tripmart.llm.columns import text_or_empty, with_struct_fields
from tripmart.llm.ordering import with_preceding_total
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace. Whitespace
# is matched up to 1,000 characters at a time, as a much longer run would overflow the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1000}(?!\S)|\s+"""

_TURN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_FORMATTED_SCHEMA = (
    "struct<formatted: string, token_ids: array<int>, loss_mask: array<boolean>>"
)


def escape(text: str) -> str:
    """Escape markers by adding a backslash after each ``<`` followed by zero or more backslashes and ``|``."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass(frozen=True)
class ChatTemplate:
    """A byte-level vocabulary, given as the contents of a tiktoken rank file, and loss mask settings.

    The loss covers messages from ``learned_roles`` and, if ``learn_end`` is set, their end markers.
    """

    rank_file: str = field(repr=False)
    learned_roles: Collection[str] = ("assistant",)
    learn_end: bool = False
    split_pattern: str = SPLIT_PATTERN

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        """The tiktoken encoding, with the three markers appended as special tokens."""
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, self.rank_file.splitlines())
        }
        marker_ids = {
            marker: token_id
            for token_id, marker in enumerate(MARKERS, start=len(ranks))
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the UTF-8 byte spans covered by the loss, in ascending order."""
        rendered, spans = bytearray(), []
        for role, text in turns:
            rendered += f"{START}{escape(role)}{SEPARATOR}".encode()
            start = len(rendered)
            rendered += f"{escape(text)}{END}".encode()
            if role in self.learned_roles:
                spans.append(
                    (
                        start,
                        len(rendered) if self.learn_end else len(rendered) - len(END),
                    )
                )
        return rendered.decode(), spans

    def encode(self, formatted: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and byte offsets, where token i spans ``offsets[i]`` to ``offsets[i + 1]``."""
        token_ids = np.array(
            self.tokenizer.encode(formatted, allowed_special="all"), np.int32
        )
        return token_ids, lengths_to_offsets(self._token_bytes[token_ids])

    def format(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted conversation, its token ids and the per-token loss mask."""
        formatted, spans = self.render(turns)
        token_ids, offsets = self.encode(formatted)
        token_starts = offsets[:-1]
        token_ends = offsets[1:]
        loss_mask = np.zeros(len(token_ids), bool)
        for start, end in spans:
            loss_mask[
                token_ends.searchsorted(start, "right") : token_starts.searchsorted(
                    end, "left"
                )
            ] = True
        return formatted, token_ids, loss_mask

    def learned_texts(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of tokens where ``loss_mask`` is true."""
        spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [
            unescape(self.tokenizer.decode(token_ids[start:end].tolist(), "strict"))
            for start, end in spans
        ]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(token)
                for token in self.tokenizer.decode_tokens_bytes(
                    range(self.tokenizer.n_vocab)
                )
            ]
        )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, *, max_turns: int = 1024
) -> DataFrame:
    """Convert rows of conv_id, turn, role and text into ``formatted``, ``token_ids`` and ``loss_mask``.

    Returns one row per conversation, unless it has more than ``max_turns`` rows. Such a conversation
    is split across tasks into ``parts`` rows, indexed by ``part``, that concatenate to the same result.

    Turns are sorted by turn number (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and text is never truncated. Rows with a null conv_id form a
    single conversation. Other columns are ignored, and empty input produces an empty result.
    """

    def format_batch(batch: pa.Array) -> pa.Array:
        conversations = (
            [(turn["role"], turn["text"]) for turn in turns]
            for turns in batch.to_pylist()
        )
        formatted, token_ids, masks = zip(*map(template.format, conversations))
        return struct_array(
            formatted=pa.array(formatted),
            token_ids=pa.array(token_ids),
            loss_mask=pa.array(masks),
        )

    normalized_df = turns_df.select(
        struct("conv_id").alias(
            "conversation"
        ),  # Wrap the key in a struct to make joins null-safe
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversations_df = (
        _split_long_conversations(normalized_df, max_turns)
        .groupBy("conversation", "part", "parts")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
        .select("conversation.conv_id", "part", "parts", "turns")
    )
    return with_struct_fields(
        conversations_df, map_batches(col("turns"), format_batch, _FORMATTED_SCHEMA)
    ).drop("turns")


def _split_long_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    part_counts_df = turns_df.groupBy("conversation").agg(
        *named_columns(parts=f"ceil(count(*) / {max_turns})")
    )
    multi_part_df = broadcast_if_small(
        materialize(part_counts_df.filter("parts > 1"), "long-conversations")
    )
    single_part_df = with_columns(
        turns_df.join(multi_part_df, "conversation", "left_anti"), part="0L", parts="1L"
    )
    numbered_df = with_preceding_total(
        turns_df.join(multi_part_df, "conversation"),
        "part",
        amount="1",
        groups=["conversation"],
        section=f"struct(unnumbered, turn div {max_turns} AS stretch)",
        order=_TURN_ORDER,
    )
    return single_part_df.unionByName(
        with_columns(numbered_df, part=f"part div {max_turns}")
    )
