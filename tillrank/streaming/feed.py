"""The till feed: one message per sale line, with a ``message_id`` and a ``sent_at``, delivered at least once."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, however late a duplicate arrives. Only the IDs are kept in state.

    A streaming ``dropDuplicates`` has no map-side step before its shuffle, so a till that keeps resending one
    message would overload a single task. Each Arrow batch is therefore deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["message_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


def get_valid_messages(
    feed: DataFrame,
    required: Sequence[str],
    days: DayRange | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Apply ``measures.select_sale_lines``, keeping ``message_id`` and ``sent_at``, and deduplicate the result.

    Duplicates are identical in all columns, so filtering first is safe and keeps fewer IDs in state.
    """
    return deduplicate_messages(
        select_sale_lines(
            feed, required, days, optional, keep=["message_id", "sent_at"]
        )
    )
