"""A reverse geocoding client over HTTP: longitude and latitude to province and city.

For use with ``operators.service_lookup.enrich_from_service``.  The request
URL is a template with ``{lng}``, ``{lat}`` and ``{key}`` fields, and the
answer is JSON; ``province_path`` and ``city_path`` name the answer's fields
as dotted paths.  Anything but HTTP 200 with both fields present counts as
"nothing known".  Only the standard library is used, so every executor can
run it.  It has not been run against a live service in this repository.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from dataclasses import dataclass


def _dig(obj, path: str):
    for part in path.split("."):
        if isinstance(obj, list):
            obj = obj[int(part)] if part.isdigit() and int(part) < len(obj) else None
        elif isinstance(obj, dict):
            obj = obj.get(part)
        else:
            return None
    return obj if isinstance(obj, str) and obj else None


@dataclass
class HttpReverseGeocoder:
    url_template: str
    api_key: str = ""
    province_path: str = "province"
    city_path: str = "city"
    timeout_s: float = 3.0

    def lookup(self, lng: float, lat: float) -> dict | None:
        url = self.url_template.format(
            lng=f"{lng:.6f}", lat=f"{lat:.6f}", key=urllib.parse.quote(self.api_key, safe="")
        )
        with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
            if resp.status != 200:
                return None
            body = json.loads(resp.read().decode("utf-8"))
        province, city = _dig(body, self.province_path), _dig(body, self.city_path)
        if province is None or city is None:
            return None
        return {"province": province, "city": city}
