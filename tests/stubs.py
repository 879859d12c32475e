"""Stand-ins for external services, importable by Python workers."""

from __future__ import annotations

import json


def stub_transport(url, headers, timeout):
    # Made-up responses for the tests: one path fails, one is truncated, the rest return a small array.
    if "fail" in url:
        return 500, "<html>oops</html>"
    if "broken" in url:
        return 200, '[{"a": 1'
    return 200, json.dumps([{"url": url, "auth": bool(headers)}])
