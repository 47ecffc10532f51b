"""Count tokens for every prefix of each document, so that token budgets can be applied without re-tokenizing.

Counts match the ``tokenizers`` library with no added special tokens, truncation or padding. A special token that
appears in the text counts as that token. Null text is treated as empty, and invalid UTF-8 as the replacement character.
Each input row produces one output row regardless of its id, and empty input produces empty output. Each text is
processed in full by a single task, using memory proportional to its length.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns
from hearthroll.llm.arrays import Batches, chunks, list_array, lengths_to_offsets
from hearthroll.llm.frames import VALID_TEXT, broadcast_model, texts_of
from hearthroll.llm.prefix_bpe import PrefixCounter


def count_tokens(
    docs: DataFrame, tokenizer_file: str, budget: int = 2048, keep_table: bool = False
) -> DataFrame:
    """Return each row's ``n_bytes``, ``n_tokens`` and ``fit_chars``, the length of its longest prefix within budget.

    ``tokenizer_file`` is a byte-level BPE file on the submitting machine; relative paths are resolved against
    ``$TOKENIZER_DIR``. If ``keep_table`` is set, the output also includes ``text`` and ``prefix_tokens``, where element
    i is the token count of the first i characters. ``n_bytes`` is the size of the text as stored.
    """
    if budget < 0 or not tokenizer_file.endswith(".json"):
        raise ValueError(
            "The budget cannot be negative, and the tokenizer must be a .json file"
        )
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    PrefixCounter.check(tokenizer_json)
    tokenizer_broadcast = broadcast_model(
        docs.sparkSession, _CachedTokenizer(tokenizer_json)
    )
    schema = "doc_id long, n_bytes long, n_tokens long, fit_chars long"
    if keep_table:
        schema += ", text string, prefix_tokens array<int>"
    count_fn = partial(
        _count_batch_tokens,
        vocabulary=tokenizer_broadcast,
        budget=budget,
        keep_table=keep_table,
    )
    texts = texts_of(docs).selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", f"{VALID_TEXT} AS text"
    )
    return texts.mapInArrow(count_fn, schema)


def truncate_to_budget(token_counts: DataFrame, budget: int) -> DataFrame:
    """Truncate each ``text`` to its longest prefix within ``budget`` and return it with its ``n_tokens``.

    Takes the output of `count_tokens` with ``keep_table=True``, so no tokenizer is needed. A longer prefix can have
    fewer tokens, so ``prefix_tokens`` is searched from the end.
    """
    fits_budget_expr = (
        f"transform(reverse(prefix_tokens), tokens -> tokens <= {max(int(budget), 0)})"
    )
    with_cutoff = with_columns(
        token_counts,
        chars=f"int(size(prefix_tokens) - array_position({fits_budget_expr}, true))",
    )
    return with_cutoff.selectExpr(
        "doc_id",
        "left(text, chars) AS text",
        "bigint(prefix_tokens[chars]) AS n_tokens",
    )


@dataclass
class _CachedTokenizer:
    """A tokenizer definition with a lazily initialized counter.

    Workers reuse broadcast values across tasks, so the counter's word cache is reused too.
    """

    definition: str
    _counter: PrefixCounter | None = None

    def counter(self) -> PrefixCounter:
        self._counter = self._counter or PrefixCounter(self.definition)
        return self._counter


def _count_batch_tokens(
    batches: Batches, vocabulary: Broadcast, budget: int, keep_table: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        prefix_counts = list(
            vocabulary.value.counter().tables(
                chunk["text"].to_numpy(zero_copy_only=False)
            )
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": chunk["n_bytes"],
            "n_tokens": np.array([counts[-1] for counts in prefix_counts], np.int64),
            "fit_chars": np.array(
                [np.flatnonzero(counts <= budget)[-1] for counts in prefix_counts],
                np.int64,
            ),
        }
        if keep_table:
            prefix_tokens = list_array(
                np.concatenate(prefix_counts),
                lengths_to_offsets([len(counts) for counts in prefix_counts]),
            )
            columns |= {"text": chunk["text"], "prefix_tokens": prefix_tokens}
        yield pa.record_batch(columns)
