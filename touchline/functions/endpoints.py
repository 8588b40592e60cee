"""Endpoint definitions for the game's API, with path matching and id extraction."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{(\w+)}")
_ID_PATTERN = "([1-9][0-9]{0,17})"


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint that serves one kind of document. Paths must match the full template exactly."""

    kind: str
    template: str

    @property
    def ids(self) -> list[str]:
        return _PLACEHOLDER.findall(self.template)

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a document of this kind."""
        return ["snapshot_id", *self.ids]

    @property
    def pattern(self) -> str:
        return rf"\A{_PLACEHOLDER.sub(_ID_PATTERN, self.template)}\z"

    def matches(self) -> Column:
        """Check whether the ``endpoint`` column matches the template. The prefix filter is pushed down to the scan."""
        path = F.col("endpoint")
        if not self.ids:
            return path == self.template
        return path.startswith(self.template.partition("{")[0]) & path.rlike(
            self.pattern
        )

    def only(self, **ids: int) -> Column:
        """Check whether the ``endpoint`` column equals the path for ``ids``. The filter is pushed down to the scan."""
        return F.col("endpoint") == self.template.format(**ids)

    def id_columns(self) -> dict[str, Column]:
        """Extract the ids from the ``endpoint`` column. They are null where the path does not match."""
        return {
            name: F.nullif(
                F.regexp_extract("endpoint", self.pattern, group), F.lit("")
            ).cast("bigint")
            for group, name in enumerate(self.ids, start=1)
        }

    def path(self) -> Column:
        """Build the request path from the id columns."""
        return F.format_string(_PLACEHOLDER.sub("%d", self.template), *self.ids)


# The six API endpoints.
BOOTSTRAP = Endpoint("bootstrap", "bootstrap-static/")
FIXTURES = Endpoint("fixtures", "fixtures/")
SUMMARY = Endpoint("summary", "element-summary/{player_id}/")
PROFILE = Endpoint("profile", "entry/{manager_id}/")
HISTORY = Endpoint("history", "entry/{manager_id}/history/")
PICKS = Endpoint("picks", "entry/{manager_id}/event/{gw}/picks/")
ENDPOINTS = (BOOTSTRAP, FIXTURES, SUMMARY, PROFILE, HISTORY, PICKS)


def endpoint_kind() -> Column:
    """Classify the ``endpoint`` column by kind, returning 'other' if no endpoint matches."""
    return F.coalesce(
        *[F.when(endpoint.matches(), endpoint.kind) for endpoint in ENDPOINTS],
        F.lit("other"),
    )


def extract_path_ids() -> dict[str, Column]:
    """Extract the ids of every endpoint kind from the ``endpoint`` column. Ids absent from the path are null."""
    id_maps = [endpoint.id_columns() for endpoint in ENDPOINTS]
    return {
        name: F.coalesce(*[id_map[name] for id_map in id_maps if name in id_map])
        for ids in id_maps
        for name in ids
    }
