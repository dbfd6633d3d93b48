"""HTTP transports used on executors by :mod:`estuary.sources.http` and
:mod:`estuary.sinks.webhook`.

``http://`` and ``https://`` URLs go over the network with a timeout. ``file://`` URLs stand for
an endpoint on a shared file system: a GET reads the file at that path (404 when it does not
exist) and a POST appends the payload as one line to a new file in that folder, so jobs can run
offline and their deliveries can be inspected.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass


# Answers worth asking again: rate limiting and server errors; NULL is a transport failure.
RETRYABLE = {429, 500, 502, 503, 504}


def retryable(status: int | None) -> bool:
    return status is None or status in RETRYABLE


@dataclass
class Response:
    status: int | None
    body: str | None
    error: str | None
    elapsed_ms: int


def _file_path(url: str) -> str:
    return urllib.parse.unquote(urllib.parse.urlparse(url).path)


class Transport:
    """GET and POST with a timeout. Exceptions never escape; they come back as ``error``."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout
        self._outbox_files: dict[str, object] = {}

    def get(self, url: str) -> Response:
        start = time.monotonic()
        try:
            if url.startswith("file://"):
                path = _file_path(url)
                if not os.path.isfile(path):
                    return Response(404, None, None, _ms(start))
                with open(path, encoding="utf-8") as f:
                    return Response(200, f.read(), None, _ms(start))
            req = urllib.request.Request(url, method="GET")
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"), None, _ms(start))
        except urllib.error.HTTPError as e:
            return Response(e.code, e.read().decode("utf-8", "replace"), None, _ms(start))
        except Exception as e:  # transport failure: no status
            return Response(None, None, f"{type(e).__name__}: {e}", _ms(start))

    def post(self, url: str, payload: str) -> Response:
        start = time.monotonic()
        try:
            if url.startswith("file://"):
                folder = _file_path(url)
                f = self._outbox_files.get(folder)
                if f is None:
                    os.makedirs(folder, exist_ok=True)
                    f = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "a", encoding="utf-8")
                    self._outbox_files[folder] = f
                f.write(payload.replace("\n", "\\n") if "\n" in payload else payload)
                f.write("\n")
                f.flush()
                return Response(200, None, None, _ms(start))
            req = urllib.request.Request(
                url,
                data=payload.encode("utf-8"),
                headers={"Content-Type": "application/json"},
                method="POST",
            )
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, None, None, _ms(start))
        except urllib.error.HTTPError as e:
            return Response(e.code, None, None, _ms(start))
        except Exception as e:  # a failed post is reported in the receipt, not raised
            return Response(None, None, f"{type(e).__name__}: {e}", _ms(start))

    def close(self) -> None:
        for f in self._outbox_files.values():
            f.close()
        self._outbox_files.clear()


def _ms(start: float) -> int:
    return int((time.monotonic() - start) * 1000)
