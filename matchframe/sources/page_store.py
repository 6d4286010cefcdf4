"""A box-score table ingested incrementally, page by page, across runs."""

from pyspark.sql import DataFrame

from matchframe.operators.crawls import page_status
from matchframe.operators.joins import broadcast_if_small
from matchframe.schemas import BOX_SCORE_SCHEMA
from matchframe.sources.pages import box_score_records, parse_responses
from matchframe.sources.runs import RunLog
from matchframe.sources.tables import write_table

_PAGE_SCHEMA = {"crawl_id": "bigint", "page": "bigint"}
_RECORD_SCHEMA = {**_PAGE_SCHEMA, "pos": "int", "run": "int", **BOX_SCORE_SCHEMA}


class PageStore(RunLog):
    """A store that ingests pages atomically by committing each run's `records` and `finished_pages` together."""

    def finished_pages(self) -> DataFrame:
        """Return `crawl_id` and `page` for every ingested page, including pages with no records."""
        return self.table("finished_pages", _PAGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return all stored records, each with the one-based number of the run that ingested it."""
        return self.table("records", _RECORD_SCHEMA)

    def ingest(self, responses: DataFrame) -> None:
        """Ingest the first valid response for each page that is not already stored."""
        pending_responses = responses.join(
            self.finished_pages(), list(_PAGE_SCHEMA), "left_anti"
        )
        with self.new_run() as (run_number, folder):
            selected_pages = write_table(
                page_status(parse_responses(pending_responses))
                .selectExpr(*_PAGE_SCHEMA, "good_fetch_id AS fetch_id")
                .dropna(),
                f"{folder}/finished_pages",
            )
            new_responses = responses.join(
                broadcast_if_small(selected_pages.select("fetch_id")),
                "fetch_id",
                "left_semi",
            )
            records = box_score_records(
                new_responses, keep=list(_PAGE_SCHEMA)
            ).selectExpr("*", f"{run_number} AS run")
            write_table(records, f"{folder}/records")
