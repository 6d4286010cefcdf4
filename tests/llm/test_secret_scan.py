"""Tests for secret scanning. All credentials are fake, either handwritten or from a seeded random generator."""

import hashlib
import itertools
import math
import random
import re
import string
from collections import defaultdict

import pytest

from matchframe.llm.automata import END_SYMBOL, Automaton, infer_transitions
from matchframe.llm.jobs import secret_spans
from matchframe.llm.secret_scan import INFERRED, learn_formats, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    table,
)

BENIGN_TEXT = "The internationalization of well-established counterrevolutionaries, or INTERNATIONALIZATION in 12."


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def brute_force(text, whole_matches=False):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "passwd=",
        " = ",
        '"',
        ":",
        "AKIA",
        "0123abcd",
        "ABCD123",
        "🙂",
        " ",
        "x.y-z",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    rows = collect_by_id(scan_secrets(make_documents(spark, texts)))
    actual = [
        [span[:3] for span in rows[n].spans if span.kind != INFERRED]
        for n in range(400)
    ]
    assert actual == [brute_force(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        '🙂 Token = "0123456789abcdef"',
        "secret:AKIA0123456789ABCD",
        "token=short",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(
        ["assign:2:27,hex:11:27", "assign:0:25,access:7:25", ""]
    ):
        assert (rows[doc_id].spans, rows[doc_id].base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )


def test_state_merging_recovers_generating_grammar():
    rng = random.Random(0)
    examples = ["x" + "ab" * int(rng.expovariate(0.5)) + "y" for _ in range(2000)]
    transitions = list(infer_transitions(examples))
    automaton = Automaton(transitions)
    assert len({state for state, *_ in transitions}) == 4
    assert (
        automaton.log_likelihood("x" + "ab" * 100 + "y")
        > -math.inf
        == automaton.log_likelihood("xaaby")
    )
    assert sum(
        2 ** automaton.log_likelihood(f"x{'ab' * n}y") for n in range(200)
    ) == pytest.approx(1)


def test_automaton_accepts_all_training_examples():
    examples = [random_string(seed, "abc", seed % 17) for seed in range(300)]
    automaton = Automaton(infer_transitions(examples))
    assert all(automaton.log_likelihood(example) > -math.inf for example in examples)


def reference_state_merging(examples):
    """Merge states on a fully built prefix tree. Each state maps a symbol to its count and next state."""
    tree = defaultdict(dict)
    for example in sorted(examples):
        for depth, symbol in enumerate(example + END_SYMBOL):
            tree[example[:depth]].setdefault(
                symbol, [0, example[: depth + 1] if symbol != END_SYMBOL else ""]
            )[0] += 1

    def are_compatible(left, right):
        totals = [
            sum(count for count, _ in tree[state].values()) for state in (left, right)
        ]
        hoeffding_bound = math.sqrt(math.log(2 / 0.01) / 2) * sum(
            total**-0.5 for total in totals
        )
        probs = [
            {s: tree[state][s][0] / total for s in tree[state]}
            for state, total in zip((left, right), totals)
        ]
        return all(
            abs(probs[0].get(s, 0) - probs[1].get(s, 0)) <= hoeffding_bound
            for s in {*probs[0], *probs[1]}
        ) and all(
            are_compatible(tree[left][s][1], tree[right][s][1])
            for s in tree[left].keys() & tree[right].keys() - {END_SYMBOL}
        )

    def merge_subtree(source, destination):
        for symbol, (count, next_state) in tree[source].items():
            transition = tree[destination].setdefault(symbol, [0, next_state])
            transition[0] += count
            if transition[1] != next_state:
                merge_subtree(next_state, transition[1])

    retained_states = [""]
    while frontier := [
        transition
        for state in retained_states
        for transition in tree[state].values()
        if transition[1] not in retained_states
    ]:
        for transition in sorted(frontier, key=lambda transition: -transition[0]):
            candidate = transition[1]
            merge_target = next(
                (
                    state
                    for state in retained_states
                    if are_compatible(state, transition[1])
                ),
                None,
            )
            if merge_target is None:
                retained_states.append(candidate)
            else:
                transition[1] = merge_target
                merge_subtree(candidate, merge_target)
    return {state: tree[state] for state in retained_states}


def reference_probability(states, text):
    state, probability = "", 1.0
    for symbol in text + END_SYMBOL:
        count, next_state = states[state].get(symbol, (0, ""))
        state, probability = next_state, probability * count / sum(
            count for count, _ in states[state].values()
        )
    return probability


@pytest.mark.parametrize("seed", range(5))
def test_merging_and_scoring_match_reference_implementation(seed):
    rng = random.Random(seed)
    prefixes = rng.choices(["a", "bc", "cab"], [6, 3, 1], k=3000)
    examples = [
        prefix + random_string(rng.random(), "aaab" + prefix, int(rng.expovariate(0.4)))
        for prefix in prefixes
    ]
    automaton = Automaton(infer_transitions(examples))
    states = reference_state_merging(examples)
    assert len(states) > 3
    for text in (
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("abc", repeat=length)
    ):
        assert 2 ** automaton.log_likelihood(text) == pytest.approx(
            reference_probability(states, text)
        )


@pytest.mark.parametrize(
    ("prefix", "length"), [("mk_live_", 32), ("", 12), ("", 14), ("", 600), ("", 2000)]
)
def test_formats_learned_from_assignments_detect_standalone_secrets(
    spark, prefix, length
):
    keys = [
        prefix + random_string(seed, string.ascii_letters + string.digits, length)
        for seed in range(400)
    ]
    texts = [f"{BENIGN_TEXT} api_key: {key}" for key in keys[:300]] + [
        f"é {key}. {BENIGN_TEXT}" for key in keys[300:]
    ]
    rows = collect_by_id(
        scan_secrets(make_documents(spark, texts + [BENIGN_TEXT * 30] * 300))
    )
    inferred_spans = {
        n: [span[1:4] for span in row.spans if span.kind == INFERRED]
        for n, row in rows.items()
    }
    assert (
        sum(
            inferred_spans[n] == [(2, 2 + len(keys[n]), "assign")]
            for n in range(300, 400)
        )
        >= 95
    )
    assert not any(
        inferred_spans[n] for n in itertools.chain(range(300), range(400, 700))
    )


def test_learns_formats_from_labelled_examples(spark):
    def make_licence_key(seed):
        return "-".join(
            random_string(f"{seed}/{part}", string.ascii_uppercase + string.digits, 5)
            for part in range(5)
        )

    labelled_examples = [("licence", make_licence_key(seed)) for seed in range(300)] + [
        (None, "x"),
        ("other", None),
        ("other", "é"),
    ]
    docs = make_documents(
        spark, [f"Enter {make_licence_key(-1)} here", *[BENIGN_TEXT] * 200]
    )
    formats = learn_formats(
        table(spark, labelled_examples, "kind string, value string"),
        docs,
        examples_per_kind=200,
    )
    spans = [
        (row.doc_id, *span[:4])
        for row in scan_secrets(docs, formats).collect()
        for span in row.spans
    ]
    assert spans == [(0, INFERRED, 6, 35, "licence")]
    assert (
        formats.kinds["licence"].min_length == 29
        and formats.kinds["licence"].recall >= 0.9
    )


def test_handles_edge_case_rows(spark):
    assert dict(
        scan_secrets(make_edge_case_documents(spark)).collect()
    ) == dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert scan_secrets(make_edge_case_documents(spark).limit(0)).count() == 0
