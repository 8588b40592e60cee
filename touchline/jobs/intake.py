"""Validate stored responses, ingesting the valid ones and quarantining the rest."""

from pyspark.sql import DataFrame

from touchline.sinks.reports import report_findings, write_table
from touchline.sinks.table import Table
from touchline.sources import responses, season
from touchline.storage import cached, checkpoint


def ingest_responses(payloads: DataFrame, output: str) -> DataFrame:
    """Upsert each document's first valid response into ``output/responses``, partitioned by kind.

    Later runs write only new documents and late-arriving responses with a lower attempt number.
    """
    new_responses = responses.get_accepted_responses(payloads)
    table = Table(
        payloads.sparkSession,
        f"{output}/responses",
        responses.DOCUMENT_KEY,
        ["kind"],
        new_responses.schema,
    )
    if table.exists():
        new_responses = responses.get_accepted_responses(
            responses.drop_superseded_responses(payloads, table.read())
        )
    table.upsert(new_responses)
    return table.read()


def quarantine_responses(payloads: DataFrame, output: str) -> DataFrame:
    """Write every unusable response, with its rejection reason and body, to ``output/quarantine``."""
    with cached(
        responses.select_validation_results(responses.checked(payloads))
    ) as validation_results:
        return write_table(
            responses.get_rejected_responses(validation_results), output, "quarantine"
        )


def get_validated_lists(
    payloads: DataFrame, output: str, *list_names: str
) -> list[DataFrame]:
    """Return the typed entries of each named season list, for snapshots whose teams are safe to join on.

    Rejected snapshots are reported with their reason in ``output/refused_snapshots``.
    """
    season_lists = checkpoint(season.validate_season_lists(payloads, *list_names))
    report_findings(
        season_lists.filter("refusal IS NOT NULL").select("snapshot_id", "refusal"),
        output,
        "refused_snapshots",
    )
    return [
        season.entries(season_lists.filter("refusal IS NULL"), name)
        for name in list_names
    ]
