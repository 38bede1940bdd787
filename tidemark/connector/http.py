"""HTTP transport of the remote time-series store, used inside tasks.

A transport is any picklable callable ``(url, body) -> (status, text)``;
``status`` is None when no answer came (connection refused, timeout).  The
default, ``UrlTransport``, posts JSON with the standard library.  Jobs take
the transport as an argument, so tests and other stores plug in their own.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit


@lru_cache
def _address(url: str) -> tuple[str, int | None, str] | None:
    """Host, port and target of a URL that can be asked directly."""
    to = urlsplit(url)
    if to.scheme != "http" or not to.hostname or to.username or urllib.request.getproxies():
        return None
    return to.hostname, to.port, (to.path or "/") + (f"?{to.query}" if to.query else "")


@dataclass(frozen=True)
class UrlTransport:
    """POST a JSON body and return (status, response text).

    Plain HTTP goes straight to the store, which costs a fraction of the general
    way.  That one serves HTTPS, proxies and redirects.
    """

    timeout: float = 10.0

    def __call__(self, url: str, body: str) -> tuple[int | None, str]:
        address = _address(url)
        if address is None:
            return self._open(url, body)
        host, port, target = address
        connection = http.client.HTTPConnection(host, port, timeout=self.timeout)
        try:
            headers = {"Content-Type": "application/json", "Connection": "close"}
            connection.request("POST", target, body.encode("utf-8"), headers)
            answer = connection.getresponse()
            if answer.status not in (301, 302, 303, 307, 308):
                return answer.status, answer.read().decode("utf-8", "replace")
        except OSError as err:
            return None, str(err)
        finally:
            connection.close()
        return self._open(url, body)

    def _open(self, url: str, body: str) -> tuple[int | None, str]:
        request = urllib.request.Request(
            url, data=body.encode("utf-8"), method="POST", headers={"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError) as err:
            return None, str(getattr(err, "reason", err))


def retryable(status: int | None) -> bool:
    """No answer or a 5xx is worth another attempt; other failures are not."""
    return status is None or 500 <= status <= 599


def ok(status: int | None) -> bool:
    return status is not None and 200 <= status <= 299


@dataclass(frozen=True)
class Sent:
    """Outcome of one body: final status, attempts made, error and answer."""

    status: int | None
    attempts: int
    error: str | None
    text: str


@dataclass
class Sender:
    """Posts bodies in rounds until each is answered for good.

    A round posts every body that is still open once; those whose failure is
    retryable go into the next round, ``backoff * 2**k`` seconds later, up to
    ``max_attempts`` rounds.  So a store that is down costs a task one wait per
    round, however many bodies it has, and every body is tried.
    """

    transport: object
    max_attempts: int = 5
    backoff: float = 0.05

    def send(self, url: str, bodies: Sequence[str]) -> list[Sent]:
        """The outcomes, in the order of ``bodies``."""
        out: dict[int, Sent] = {}
        waiting = list(range(len(bodies)))
        for attempt in range(self.max_attempts):
            if attempt and waiting:
                time.sleep(self.backoff * 2 ** (attempt - 1))
            for i in waiting:
                status, text = self.transport(url, bodies[i])
                out[i] = Sent(status, attempt + 1, None if ok(status) else text or f"status {status}", text)
            waiting = [i for i in waiting if retryable(out[i].status)]
        return [out[i] for i in range(len(bodies))]
