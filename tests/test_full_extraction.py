"""The extraction run counts what the single jobs return."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainrisk.plans import extraction

JOBS = {
    "wallets": (extraction.extract_active_wallets, "chainId"),
    "smart_contracts": (extraction.extract_chain_contracts, "chainId"),
    "transactions": (extraction.extract_wallet_transactions, "chain_id"),
    "lending_events": (extraction.extract_lending_events, "chain_id"),
    "tokens": (extraction.export_chain_tokens, "chain_id"),
    "token_transfers": (extraction.extract_contract_transfers, "chain_id"),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_full_extraction(spark, dataset):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    want = {(name, chain): 0 for name in JOBS for chain in ("0x1", "0x38", "0x89")}
    for name, (job, column) in JOBS.items():
        want |= {(name, r[0]): r[1] for r in job(spark, tables).groupBy(column).count().collect()}
    want["multichain_wallets", "all"] = extraction.extract_multichain_wallets(spark, tables).count()
    for name, source in (("wallet_addresses", "wallets"), ("contract_addresses", "smart_contracts")):
        addresses = JOBS[source][0](spark, tables).agg(F.countDistinct("address")).first()[0]
        want[name, "all"] = addresses
    rows = extraction.full_batch_extraction(spark, tables).collect()
    assert len(rows) == 21
    assert {(r["output"], r["chain"]): r["rows"] for r in rows} == want
