"""Retry policy for reads and writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts and the delay between them, in seconds."""

    attempts: int = 3
    pause: float = 3.0

    def run(
        self,
        action: Callable[[], object],
        description: str,
        retry_on: type[Exception] = Exception,
    ) -> str | None:
        """Run the action with retries. Return None on success, otherwise the last error message."""
        last_error = None
        for attempt in range(1, self.attempts + 1):
            if last_error:
                time.sleep(self.pause)
            try:
                action()
            except retry_on as error:
                last_error = f"{type(error).__name__}: {error}"
                log.warning(
                    "%s, attempt %d of %d: %s",
                    description,
                    attempt,
                    self.attempts,
                    last_error,
                )
            else:
                return None
        return last_error
