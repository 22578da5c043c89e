"""A client for geocoding services that respond to `GET <endpoint>?address=...` with JSON."""

import os
from dataclasses import dataclass
from urllib.parse import urlencode
from urllib.request import urlopen


@dataclass(frozen=True)
class HttpGeocoder:
    """Callable client that geocodes an address and returns the response body.

    `key_variable` names the environment variable that holds the API key on the executors, so the
    key never appears in a serialized job, query plan or log.
    """

    endpoint: str
    key_variable: str | None = None
    timeout_seconds: float = 10.0

    def __call__(self, address: str) -> str:
        query = {"address": address}
        if self.key_variable:
            query["key"] = os.environ[self.key_variable]
        separator = "&" if "?" in self.endpoint else "?"
        with urlopen(
            f"{self.endpoint}{separator}{urlencode(query)}",
            timeout=self.timeout_seconds,
        ) as response:
            return response.read().decode("utf-8", errors="replace")
