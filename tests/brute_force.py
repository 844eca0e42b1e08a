"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import groupby, pairwise

SUCCESS, EXIT = "success", "exit"


def sessions(
    requests: Iterable[tuple], gap: float = 300, inclusive: bool = False
) -> list[list]:
    """Group ``http_log`` rows into sessions, each ordered by event time."""
    valid_rows = [row for row in requests if row[0] is not None and row[3] is not None]
    result = []
    for row in sorted(valid_rows, key=lambda row: (row[3], row[0])):
        if result and result[-1][-1][3] == row[3]:
            idle_seconds = (row[0] - result[-1][-1][0]).total_seconds()
            if idle_seconds < gap or (idle_seconds == gap and not inclusive):
                result[-1].append(row)
                continue
        result.append([row])
    return result


def extract_numeric_ids(session: list[tuple], method: str, prefix: str) -> list[tuple]:
    """Return sorted (event time, numeric id) pairs for a session's requests to one route."""
    raw_ids = [
        (time, path.split("/")[2])
        for time, request_method, path, _ in session
        if request_method == method and (path or "").startswith(prefix)
    ]
    return sorted(
        (time, int(text)) for time, text in raw_ids if re.fullmatch("[0-9]{1,18}", text)
    )


def count_campaign_transitions(requests: Iterable[tuple]) -> Counter:
    """Count in-session transitions from each campaign to the next, ``SUCCESS`` or ``EXIT``."""
    transitions = Counter()
    for session in sessions(requests):
        issues = extract_numeric_ids(session, "POST", "/rewards/")
        views = extract_numeric_ids(session, "GET", "/campaigns/")
        viewed = [
            campaign for time, campaign in views if not issues or time <= issues[0][0]
        ]
        path = [campaign for campaign, _ in groupby(viewed)]
        transitions.update(pairwise([*path, SUCCESS if issues else EXIT]))
    return transitions


def count_outgoing_transitions(transitions: Counter) -> Counter:
    """Count the outgoing transitions of each state."""
    return Counter(state for state, _ in transitions.elements())


def compute_success_probabilities(transitions: Counter) -> dict:
    """Approximate each state's probability of reaching ``SUCCESS`` by fixed-point iteration."""
    totals = count_outgoing_transitions(transitions)
    probabilities = {}
    for _ in range(300):
        previous = {**probabilities, SUCCESS: 1.0}
        probabilities = dict.fromkeys(totals, 0.0)
        for (state, target), count in transitions.items():
            probabilities[state] += count / totals[state] * previous.get(target, 0.0)
    return probabilities


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)
