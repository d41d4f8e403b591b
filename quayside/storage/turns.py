"""An advisory FIFO lock that serializes writers to avoid work wasted on commit conflicts.

When several loads merge into one table concurrently, one commits and the rest retry, so total work
is quadratic in the number of loads. Instead, each writer creates a ticket in a shared folder and
waits for earlier ones. The lock is only an optimization: commits still rely on the version check.
"""

import math
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from quayside.storage.folders import Folder, OwnedFolder

# A heartbeat renews each ticket. If the writer is killed, its ticket expires after this TTL.
TICKET_TTL_SECONDS = 60.0
POLL_SECONDS = 0.2


@contextmanager
def turn_in(queue: Folder, patience: float = math.inf) -> Iterator[None]:
    """Wait up to ``patience`` seconds for earlier writers in the queue, then run the block."""
    enqueued_ns = time.time_ns()
    deadline = time.monotonic() + patience

    def create_ticket() -> OwnedFolder:
        return OwnedFolder(
            queue, f"{enqueued_ns}_{math.ceil(time.time() + TICKET_TTL_SECONDS)}"
        ).make()

    def renew_ticket() -> None:
        while not stop_event.wait(TICKET_TTL_SECONDS / 4):
            tickets.append(create_ticket())
            tickets.pop(0).remove()

    tickets = [create_ticket()]
    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(target=renew_ticket, daemon=True)
    heartbeat_thread.start()
    try:
        while _has_earlier_ticket(queue, enqueued_ns) and time.monotonic() < deadline:
            time.sleep(POLL_SECONDS)
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        for ticket in tickets:
            ticket.remove()


def _has_earlier_ticket(queue: Folder, enqueued_ns: int) -> bool:
    tickets = (name.split("_") for name in queue.subfolders())
    return any(
        int(ticket_ns) < enqueued_ns and int(expiry) > time.time()
        for ticket_ns, expiry, _ in tickets
    )
