"""DuckDB statements that state what the queries return, used to test them.

Each statement runs over the input tables registered as views under their
names.  Only queries whose result can be stated exactly appear here; the
statements themselves live beside each query's code.
"""

from chainrisk.plans import chain_stats, contracts, exposure, extraction, results

QUERIES: dict[str, str] = {
    "chain_daily_transaction_stats": chain_stats.CHAIN_DAILY_TRANSACTION_STATS_SQL,
    "top_senders_per_chain": chain_stats.TOP_SENDERS_PER_CHAIN_SQL,
    "wallet_fee_spend": chain_stats.WALLET_FEE_SPEND_SQL,
    "active_wallet_daily_transactions": chain_stats.ACTIVE_WALLET_DAILY_TRANSACTIONS_SQL,
    "lending_volume_by_reserve": chain_stats.LENDING_VOLUME_BY_RESERVE_SQL,
    "liquidated_wallets": chain_stats.LIQUIDATED_WALLETS_SQL,
    "token_transfer_daily_counts": chain_stats.TOKEN_TRANSFER_DAILY_COUNTS_SQL,
    "contract_transfer_summary": chain_stats.CONTRACT_TRANSFER_SUMMARY_SQL,
    "wallet_daily_activity_totals": chain_stats.WALLET_DAILY_ACTIVITY_TOTALS_SQL,
    "multichain_chain_coverage": chain_stats.MULTICHAIN_CHAIN_COVERAGE_SQL,
    "multichain_daily_activity_by_chain": chain_stats.MULTICHAIN_DAILY_ACTIVITY_BY_CHAIN_SQL,
    "cross_chain_active_wallets": chain_stats.CROSS_CHAIN_ACTIVE_WALLETS_SQL,
    "wallet_token_holdings": chain_stats.WALLET_TOKEN_HOLDINGS_SQL,
    "extract_active_wallets": extraction.EXTRACT_ACTIVE_WALLETS_SQL,
    "extract_multichain_wallets": extraction.EXTRACT_MULTICHAIN_WALLETS_SQL,
    "extract_chain_contracts": extraction.EXTRACT_CHAIN_CONTRACTS_SQL,
    "extract_contract_transfers": extraction.EXTRACT_CONTRACT_TRANSFERS_SQL,
    "extract_wallet_transactions": extraction.EXTRACT_WALLET_TRANSACTIONS_SQL,
    "extract_lending_events": extraction.EXTRACT_LENDING_EVENTS_SQL,
    "export_chain_tokens": extraction.EXPORT_CHAIN_TOKENS_SQL,
    "contract_creations": contracts.CONTRACT_CREATIONS_SQL,
    "newest_creations": contracts.NEWEST_CREATIONS_SQL,
    "daily_contract_creations": contracts.DAILY_CONTRACT_CREATIONS_SQL,
    "deployer_contract_counts": contracts.DEPLOYER_CONTRACT_COUNTS_SQL,
    "earliest_history": contracts.EARLIEST_HISTORY_SQL,
    "contract_history_spans": contracts.CONTRACT_HISTORY_SPANS_SQL,
    "normalize_request_addresses": results.NORMALIZE_REQUEST_ADDRESSES_SQL,
    "validate_requests": results.VALIDATE_REQUESTS_SQL,
    "unscored_requests": results.UNSCORED_REQUESTS_SQL,
    "submit_score_requests": results.SUBMIT_SCORE_REQUESTS_SQL,
    "request_daily_funnel": results.REQUEST_DAILY_FUNNEL_SQL,
    "resolve_request_results": results.RESOLVE_REQUEST_RESULTS_SQL,
    "prediction_counts_per_address": results.PREDICTION_COUNTS_PER_ADDRESS_SQL,
    "daily_prediction_summary": results.DAILY_PREDICTION_SUMMARY_SQL,
    "verdict_activity_profile": results.VERDICT_ACTIVITY_PROFILE_SQL,
    "latest_prediction_per_address": results.LATEST_PREDICTION_PER_ADDRESS_SQL,
    "verdict_flips": results.VERDICT_FLIPS_SQL,
    "risky_contract_watchlist": results.RISKY_CONTRACT_WATCHLIST_SQL,
    "upsert_prediction_index": results.UPSERT_PREDICTION_INDEX_SQL,
    "contract_verdict_lookup": results.CONTRACT_VERDICT_LOOKUP_SQL,
    "deployer_risk_profile": exposure.DEPLOYER_RISK_PROFILE_SQL,
    "deployer_rings": exposure.DEPLOYER_RINGS_SQL,
    "token_holder_concentration": exposure.TOKEN_HOLDER_CONCENTRATION_SQL,
    "lending_liquidation_timeline": exposure.LENDING_LIQUIDATION_TIMELINE_SQL,
}
