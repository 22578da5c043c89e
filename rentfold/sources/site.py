"""An HTTP client that downloads the rental site's pages."""

from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class HttpSite:
    """A callable that fetches a URL and returns the page's `http_status` and `html`.

    HTTP error responses are returned rather than raised, since the status code is used to detect blocking.
    """

    user_agent: str = "rentfold"
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> dict:
        try:
            response = urlopen(
                Request(url, headers={"User-Agent": self.user_agent}),
                timeout=self.timeout_seconds,
            )
        except HTTPError as error:
            response = error
        with response:
            content = response.read()
        try:
            html = content.decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
        except LookupError:
            html = content.decode("utf-8", errors="replace")
        return {"http_status": response.status, "html": html}
