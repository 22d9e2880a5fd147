"""Stub HTTP client with canned responses, for testing fetches without network access."""

from larderline.sources.http import WebClient


def make_stub_client(responses, **client_options):
    """Build a client from a mapping of URL to text, bytes, a status code, or None for a timeout."""

    def transport(url, _timeout_seconds):
        response = responses.get(url, 404)
        if response is None:
            raise TimeoutError("no answer")
        if isinstance(response, int):
            return response, b"<body>Sorry</body>"
        return 200, response.encode() if isinstance(response, str) else response

    return WebClient(
        transport=transport, **{"tasks": 2, "pause_seconds": 0, **client_options}
    )
