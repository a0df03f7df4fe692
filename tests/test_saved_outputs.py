"""What the jobs write and read back is what their statements say."""

from __future__ import annotations

import os

import pytest

from chainrisk.operators.selection import WALLET_COLUMNS, project_entity
from chainrisk.plans import saved_outputs
from chainrisk.plans.sql import QUERIES
from tests.compare import assert_same_rows

JOBS = {
    "extract_active_wallets": saved_outputs.active_wallets,
    "extract_multichain_wallets": saved_outputs.multichain_wallets,
    "extract_chain_contracts": saved_outputs.chain_contracts,
    "extract_wallet_transactions": saved_outputs.wallet_transactions,
    "extract_lending_events": saved_outputs.lending_events,
    "export_chain_tokens": saved_outputs.chain_tokens,
    "extract_contract_transfers": saved_outputs.contract_transfers,
    "validate_requests": saved_outputs.checked_requests,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_written_rows(spark, name, dataset):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_same_rows(JOBS[name](spark, tables), tables, QUERIES[name])


def test_absent_columns_keep_their_type(spark, odd):
    wallets = spark.read.parquet(f"{odd}/wallets.parquet").select(*WALLET_COLUMNS)
    assert project_entity(wallets.select("_id"), WALLET_COLUMNS).dtypes == wallets.dtypes
