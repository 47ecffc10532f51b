"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers are composed into one that reads a clause's word categories, with each stage consuming the output
of the previous one. A word emitted as an abuse symbol adds its weight, multiplied by all five arc weights, to the
clause score. The sum is multiplied by the final state weight, which exceeds one if the clause targets someone.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

SYMBOLS = range(13)
OTHER, INSULT, LEARNED, THREAT, INTENSIFIER, INTENT, VIOLENCE = SYMBOLS[:7]
TARGET, NEGATOR, BELIEF, CONTRAST, REPORTING, QUOTE = SYMBOLS[7:]

# Lowercase English words by category. The tokenizer splits on apostrophes, so "won't" ends in "t" and "I'll" in "ll".
WORDS_BY_SYMBOL = {
    INSULT: "asshole assholes bastard bastards bitch clown clowns cretin dickhead disgusting dumb dumbass fool fools "
    "idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin "
    "worthless",
    INTENSIFIER: "absolute bloody complete damn fucking so such total totally utter utterly",
    INTENT: "gonna going ll must shall should wanna will",
    VIOLENCE: "butcher choke hurt kill lynch murder punch shoot slaughter stab strangle torture",
    TARGET: "he her him she them they u ur you your yourself yourselves",
    NEGATOR: "cannot hardly neither never no nobody nor not t",
    BELIEF: "believe believes consider feel mean say saying suppose think thinks thought",
    CONTRAST: "although but however yet",
    REPORTING: "alleged called claimed claims quoted reported said says shouted testified wrote",
    QUOTE: '"',
}

Arc = tuple[Hashable, int, float]


class AbuseScores(NamedTuple):
    """Scores for targeted insults, threats, untargeted built-in insults and untargeted learned insults."""

    aimed: float
    threats: float
    lone: float
    learned: float


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[tuple[int, int, float]]]
    final: list[float]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        transition: Callable[..., Arc],
        final_weight: Callable = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition(state, symbol)``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            state_arcs = [transition(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in state_arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in state_arcs
                ]
            )
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            left_state, intermediate_symbol, left_weight = self.arcs[state[0]][symbol]
            right_state, output, right_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (left_state, right_state), output, left_weight * right_weight

        return self.explore(
            (0, 0),
            transition,
            lambda state: self.final[state[0]] * other.final[state[1]],
        )

    def weigh(self, symbols: Iterable[int], weights: Iterable[float]) -> AbuseScores:
        """Compute the abuse scores for one clause from each word's category and lexicon weight."""
        state, output_scores = 0, [0.0] * len(SYMBOLS)
        for symbol, weight in zip(symbols, weights):
            state, output, arc_weight = self.arcs[state][symbol]
            output_scores[output] += weight * arc_weight
        built_in, learned, threats = (
            self.final[state] * output_scores[output]
            for output in (INSULT, LEARNED, THREAT)
        )
        if self.final[state] > 1:
            return AbuseScores(built_in + learned, threats, 0.0, 0.0)
        return AbuseScores(0.0, threats, built_in, learned)


def _insult_transition(is_heated: bool, symbol: int) -> Arc:
    """Upweight an insult that immediately follows an intensifier or another insult."""
    is_insult = symbol in (INSULT, LEARNED)
    return (
        is_insult or symbol == INTENSIFIER,
        symbol,
        1.5 if is_heated and is_insult else 1.0,
    )


def _threat_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Emit a threat when a target follows a violent verb within two words, upweighted after a stated intent."""
    intent_window, verb_window = state
    if symbol == TARGET and verb_window:
        return (0, 0), THREAT, 2.0 if intent_window else 1.0
    return (
        (
            5 if symbol == INTENT else max(intent_window - 1, 0),
            2 if symbol == VIOLENCE else max(verb_window - 1, 0),
        ),
        symbol,
        1.0,
    )


def _target_transition(is_aimed: bool, symbol: int) -> Arc:
    """Track whether the clause has a target, either before or after the abusive word."""
    return is_aimed or symbol in (TARGET, THREAT), symbol, 1.0


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Heavily downweight abuse in the four words after a negator. A contrast word or a new target ends the scope.

    Negation of a belief verb carries over to its target (neg-raising), as in "I do not think you are".
    """
    scope, is_negated_belief = state
    if symbol == NEGATOR or (scope and is_negated_belief and symbol == TARGET):
        next_state = 4, False
    elif scope and symbol == BELIEF:
        next_state = 4, True
    elif scope <= 1 or symbol in (CONTRAST, TARGET):
        next_state = 0, False
    else:
        next_state = scope - 1, is_negated_belief
    return next_state, symbol, 0.1 if scope else 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight abuse attributed to someone else: in quotes, or between a reporting verb and a contrast word."""
    is_reported, is_quoted = state
    next_state = (
        symbol == REPORTING or (is_reported and symbol != CONTRAST),
        is_quoted != (symbol == QUOTE),
    )
    return next_state, symbol, 0.1 if is_reported or is_quoted else 1.0


def build_transducers() -> list[Transducer]:
    """Build the five transducers in composition order."""
    return [
        Transducer.explore(False, _insult_transition),
        Transducer.explore((0, 0), _threat_transition),
        Transducer.explore(
            False, _target_transition, lambda is_aimed: 2.0 if is_aimed else 1.0
        ),
        Transducer.explore((0, False), _negation_transition),
        Transducer.explore((False, False), _reported_speech_transition),
    ]


def clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return reduce(Transducer.compose, build_transducers())
