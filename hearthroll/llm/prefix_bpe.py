"""Exact BPE token counts for every prefix of a text, computed in one pass.

The encoding of a prefix is the encoding of a shorter prefix plus one last token, so
``count[end] = count[end - length(last[end])] + 1``. The last token is found by repeatedly merging the newest byte with
the tokens to its left, for as long as such a merge takes priority over their existing merges.
"""

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from operator import sub

import numpy as np
import regex
from tokenizers import Tokenizer

from hearthroll.functions.text import WHITE_SPACE

MAX_CACHE_SIZE = 800_000
# Number of preceding characters within a word that determine how the following text is split.
CONTEXT = 4

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# A run is a word with its leading whitespace, or a newline, word or punctuation mark that can be tokenized on its own.
# No token spans two runs, wherever the text is truncated.
_RUN = re.compile(
    f"\n(?=[{_LATIN}])|[{WHITE_SPACE}]*+(?:[{_LATIN}]++(?=[ -~])|[^{WHITE_SPACE}]++)|[{WHITE_SPACE}]++"
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")
# A prefix ending here splits differently from the full text: inside 're, 've or 'll, or after multiple spaces.
_AMBIGUOUS_SPLIT = re.compile(f"'[rvl]|[{WHITE_SPACE}]{{2}}(?![{WHITE_SPACE}])")
# A character cluster: a base character plus any following ones that normalisation may compose with it or reorder.
_LETTER = regex.compile(r"(?s).[\P{ccc=0}\p{NFC_QC=M}\u0f73\u0f75\u0f81\uff9e\uff9f]*")
# The combining mark that sorts last in canonical ordering.
_LAST_COMBINING_MARK = "\u0345"
_PROBE_TEXT = "unbelievably we're  sure\n\nthey'll PAY 12345, café or cafe\u0301...\t it's 日本 😀!? "


def _byte_symbols() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


class _Merges(dict):
    """The dynamic program (DP) over one word. Token ids follow merge rank, so lower ids merge first.

    The dict caches, for each ``left << 20 | right``, the token formed across the pair's boundary, or 0 if none.
    """

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        self._word_end = 256 if suffix else 0
        vocab = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        vocab |= {
            symbol + suffix: byte + self._word_end for symbol, byte in vocab.items()
        }
        self._rules = {}
        self._right_part = [None] * 512
        self._length = [1] * 512
        self._borders = set()
        for token, rule in enumerate(model["merges"], 512):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Every token must come from exactly one merge of earlier tokens"
                )
            vocab[left + right] = self._rules[vocab[left] << 20 | vocab[right]] = token
            self._right_part.append(vocab[right])
            self._borders.add((vocab[left[-1]] % 256, vocab[right[0]] % 256))
            self._length.append(self._length[vocab[left]] + self._length[vocab[right]])
        self._word, self._table = b"", ([0], [0], [0])

    def __missing__(self, pair: int) -> int:
        left, right = divmod(pair, 1 << 20)
        merged, parent_rank = 0, len(self._length)
        while left is not None:
            if (
                token := self._rules.get(left << 20 | right, parent_rank)
            ) < parent_rank:
                merged = token
            left, parent_rank = self._right_part[left], left
        if len(self) > MAX_CACHE_SIZE:
            self.clear()
        self[pair] = merged
        return merged

    def counts(self, word: str) -> list[int]:
        """Return the token count of each prefix, starting with the empty one, treating each as a complete word.

        The DP table is reused between calls, so a prefix shared with the previous word is not recomputed.
        """
        data, prefix = word.encode(), self._word[:16]
        while not data.startswith(prefix):
            prefix = prefix[:-1]
        self._word, complete_counts = data, self.branch(
            self._table, len(prefix), data[len(prefix) :]
        )
        if len(data) == len(word):
            return complete_counts[:]
        return [
            count
            for count, next_byte in zip(complete_counts, data + b" ")
            if next_byte & 0xC0 != 0x80
        ]

    def branch(self, table: tuple[list[int], ...], end: int, data: bytes) -> list[int]:
        """Truncate the DP table at byte ``end``, extend it with ``data``, and return each prefix's complete-word count.

        For each prefix, the table stores its last token and its token counts as a partial word and as a complete word.
        """
        (last_tokens, partial_counts, complete_counts), lengths = table, self._length
        del (
            last_tokens[end + 1 :],
            partial_counts[end + 1 :],
            complete_counts[end + 1 :],
        )
        for byte in data:
            for token, counts in (
                (byte + self._word_end, complete_counts),
                (byte, partial_counts),
            ):
                start = end
                while start and (merged := self[last_tokens[start] << 20 | token]):
                    token, start = merged, end + 1 - lengths[merged]
                counts.append(partial_counts[start] + 1)
            last_tokens.append(token)
            end += 1
        return complete_counts

    def may_join(self, left: str, right: str) -> bool:
        """Return whether any rule merges across two characters' boundary. If not, each side encodes independently."""
        return (left.encode()[-1], right.encode()[0]) in self._borders


class PrefixCounter:
    """Counts tokens per prefix for a byte-level BPE tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        specials_supported = all(
            re.fullmatch(rf"[^\s{_LATIN}]\S*", special) for special in special_tokens
        )
        if (
            spec["model"]["type"] != "BPE"
            or not spec["pre_tokenizer"]
            or not specials_supported
        ):
            raise ValueError(
                "Only byte-level BPE tokenizers with special tokens like <|end|> are supported"
            )
        self._merges = _Merges(spec["model"])
        pipeline = Tokenizer.from_str(
            json.dumps(
                {**spec, "added_tokens": [], "model": {"vocab": {}, "merges": []}}
            )
        )
        self._normal = lru_cache(1 << 16)(
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = pipeline.pre_tokenizer.pre_tokenize_str
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._latin_forms = [self._normal(chr(code)) for code in range(256)]
        self._drops_spaces = self._split(" a")[0][1] == (1, 2)
        self._steps: dict[str, bytes] = {}

    @classmethod
    def check(cls, tokenizer_json: str) -> None:
        """Raise ValueError if the tokenizer normalises or splits text in a way that the counter does not support."""
        counter = cls(tokenizer_json)
        reference = Tokenizer.from_str(tokenizer_json)
        reference.no_truncation()
        reference.no_padding()
        text = _PROBE_TEXT + "".join(
            token.content + " "
            for token in list(reference.get_added_tokens_decoder().values())[:3]
        )
        expected = [
            len(reference.encode(text[:end], add_special_tokens=False))
            for end in range(len(text) + 1)
        ]
        if next(counter.tables([text])).tolist() != expected:
            raise ValueError(
                "This tokenizer normalises or splits text in an unsupported way"
            )

    def tables(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield, for each text, the token counts of its first 0, 1, 2, ... characters."""
        if len(self._steps) > MAX_CACHE_SIZE:
            self._steps.clear()
        runs_per_text = [_RUN.findall(text) for text in texts]
        new_runs = sorted(
            set(chain.from_iterable(runs_per_text)).difference(self._steps)
        )
        for run in new_runs:
            counts = self._run_counts(run)
            self._steps[run] = array("i", map(sub, counts[1:], counts)).tobytes()
        for runs in runs_per_text:
            yield np.frombuffer(
                b"".join([bytes(4), *map(self._steps.get, runs)]), np.int32
            ).cumsum(dtype=np.int32)
        for run in new_runs:
            if len(run) > 32:
                del self._steps[run]

    def _run_counts(self, run: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(run):
            skip_space = self._drops_spaces and run[0] == " "
            return [0] * skip_space + self._merges.counts(
                run[skip_space:].translate(self._latin_forms)
            )
        counts = [0]
        for special in [*self._special.finditer(run), None]:
            # An incomplete special token is tokenized as ordinary text.
            base_count, ordinary_text = (
                counts[-1],
                run[len(counts) - 1 : special and special.end() - 1],
            )
            counts += [
                base_count + count for count in self._ordinary_counts(ordinary_text)
            ]
            if special:
                counts.append(counts[special.start()] + 1)
        return counts

    def _ordinary_counts(self, text: str) -> Iterator[int]:
        """Yield the count after each character, recounting prefixes that normalise or split unlike the full text."""
        clusters = _LETTER.findall(text)
        normalized = "".join(map(self._normal, clusters))
        table, word_spans = [0], [(0, 0), (0, 0)]
        for _, (start, end) in self._split(normalized):
            table += table[-1:] * (start + 1 - len(table))
            table[start:] = [
                table[start] + count
                for count in self._merges.counts(normalized[start:end])
            ]
            word_spans.append((start, end))
        table += table[-1:] * (len(normalized) + 1 - len(table))

        pos = 0
        count_with_suffix = self._brancher(normalized, table, word_spans)
        for cluster in clusters:
            normal_form, prefix, count = self._normal(cluster), "", 0
            for size, character in enumerate(cluster, 1):
                if (
                    normal_form != cluster
                    and size > CONTEXT
                    and (inserted := self._with_mark(prefix, character))
                ):
                    prefix, count = inserted[0], count + inserted[1]
                else:
                    prefix = (
                        cluster[:size]
                        if normal_form == cluster
                        else self._normal(cluster[:size])
                    )
                    end = pos + len(prefix)
                    is_stable = normal_form.startswith(prefix) and not (
                        end > 1 and _AMBIGUOUS_SPLIT.match(normalized, end - 2)
                    )
                    count = table[end] if is_stable else count_with_suffix(pos, prefix)
                yield count
            pos += len(normal_form)

    def _brancher(
        self, normalized: str, table: list[int], word_spans: list[tuple[int, int]]
    ) -> Callable[[int, str], int]:
        """Return a function that counts the tokens in ``normalized[:pos] + suffix``. ``pos`` must be non-decreasing.

        Within a long word, it resumes from the DP state just before ``pos``.
        """
        state, resume_pos, resume_bytes = ([0], [0], [0]), 0, 0

        def pre_tokenize(text: str) -> list[str]:
            return [text[start:end] for _, (start, end) in self._split(text)]

        def count_with_suffix(pos: int, suffix: str) -> int:
            nonlocal resume_pos, resume_bytes
            word_idx = bisect_left(word_spans, (pos,), 2) - 1
            (prev_start, _), (start, end) = word_spans[word_idx - 1 : word_idx + 1]
            if not start + 2 * CONTEXT < pos <= end:
                return table[prev_start] + sum(
                    map(
                        self._word_count,
                        pre_tokenize(normalized[prev_start:pos] + suffix),
                    )
                )
            if resume_pos <= start:
                resume_pos, resume_bytes = start, 0
            consumed = normalized[resume_pos : pos - CONTEXT].encode()
            word_tail, *next_words = pre_tokenize(
                normalized[pos - CONTEXT : pos] + suffix
            )
            n_tokens = self._merges.branch(
                state, resume_bytes, consumed + word_tail.encode()
            )[-1]
            resume_pos, resume_bytes = pos - CONTEXT, resume_bytes + len(consumed)
            return table[start] + n_tokens + sum(map(self._word_count, next_words))

        return count_with_suffix

    def _word_count(self, word: str) -> int:
        return self._merges.counts(word)[-1]

    def _with_mark(self, cluster: str, mark: str) -> tuple[str, int] | None:
        """Insert a repeated combining mark into a normalised cluster; return it and the token count delta, or None.

        A mark that the cluster already contains cannot compose with the base character, so it is only inserted in
        canonical order. Only the surrounding marks are recounted, as far as a token could extend.
        """
        trailing = set(cluster[cluster.rfind(mark) :])
        if mark not in trailing or any(
            self._normal(_LAST_COMBINING_MARK + other) != other + _LAST_COMBINING_MARK
            for other in trailing
        ):
            return None
        later_marks = "".join(
            other
            for other in trailing - {mark}
            if self._normal(other + mark) == mark + other
        )
        insert_pos = len(cluster.rstrip(later_marks))
        start, end = insert_pos - 1, insert_pos
        while start > 0 and self._merges.may_join(cluster[start - 1], cluster[start]):
            start -= 1
        # A word's last token is counted differently, so extend the span to a second boundary.
        for _ in range(2):
            end += 1
            while end < len(cluster) and self._merges.may_join(
                cluster[end - 1], cluster[end]
            ):
                end += 1
        before = cluster[start:insert_pos]
        after = cluster[insert_pos:end]
        if start <= 0 or not regex.fullmatch(r"\p{M}+", before + after):
            return None
        delta = self._word_count(before + mark + after) - self._word_count(
            before + after
        )
        return cluster[:insert_pos] + mark + cluster[insert_pos:], delta
