import re

from pyspark.sql import DataFrame

from tests.support import get_physical_plan


def get_shuffle_task_counts(plan: DataFrame | str, *keys: str) -> list[int]:
    """Return the task count of each shuffle that hash-partitions on exactly these ``keys``."""
    plan_text = plan if isinstance(plan, str) else get_physical_plan(plan)
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return [
        int(num_tasks)
        for num_tasks in re.findall(
            rf"Exchange hashpartitioning\({keys_pattern}(\d+)\)", plan_text
        )
    ]
