"""Bulk batch writes with failure isolation, so one bad batch does not block the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

log = logging.getLogger(__name__)


def write_isolating_failures(
    groups: Iterable[range],
    write: Callable[[range], None],
    is_writable: Callable[[], bool] = lambda: True,
) -> dict[range, Exception]:
    """Write each group of numbered batches, bisecting on failure. Return the failed groups with their errors.

    Every good batch is written, however many are bad. One bad batch among n costs about 2 log n attempts, and
    no run takes more than 2n. If storage is not writable after a failure, it is treated as an outage rather than
    a bad batch, and all remaining groups fail immediately.
    """
    pending = [group for group in groups if group][::-1]
    failures = {}
    while pending:
        group = pending.pop()
        try:
            write(group)
        except Exception as error:
            log.exception("Batches %d to %d could not be written.", group[0], group[-1])
            if not is_writable():
                return failures | dict.fromkeys([group, *reversed(pending)], error)
            if len(group) > 1:
                pending += group[len(group) // 2 :], group[: len(group) // 2]
            else:
                failures[group] = error
    return failures
