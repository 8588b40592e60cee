"""Validate squads against the game's rules and quarantine the invalid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.squads import SQUAD_KEY, checked_squads
from touchline.session import run_concurrently
from touchline.sinks.reports import write_table
from touchline.sources.schemas import PICK
from touchline.storage import scratch_tables


def validate_squads(picks: DataFrame, players: DataFrame, output: str) -> DataFrame:
    """Write each pick once, to ``output/clean_picks`` or ``output/quarantined_picks``.

    Returns one row per quarantined squad and ``rule`` that it breaks.
    """
    is_valid = F.array_size("broken_rules") == 0
    with scratch_tables(picks.sparkSession) as checkpoint:
        # In columnar storage the validation results are about the size of the input. Caching them takes far more space.
        squads = checkpoint(checked_squads(picks, players))
        validated_picks = squads.select(
            *SQUAD_KEY, F.inline("places"), "broken_rules"
        ).select(*SQUAD_KEY, *PICK, "broken_rules")
        write_tasks = [
            partial(
                write_table,
                validated_picks.filter(is_valid).drop("broken_rules"),
                output,
                "clean_picks",
            ),
            partial(
                write_table,
                validated_picks.filter(~is_valid),
                output,
                "quarantined_picks",
            ),
        ]
        _, quarantined = run_concurrently(picks.sparkSession, write_tasks)
    return quarantined.select(
        *SQUAD_KEY, F.explode("broken_rules").alias("rule")
    ).distinct()
