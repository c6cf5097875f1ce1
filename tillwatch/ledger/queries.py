"""Balance queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.ledger import checks
from tillwatch.ledger.replay import replay_external, replay_ledger
from tillwatch.ledger.statements import monthly_statements
from tillwatch.sources.inputs import ACCOUNTS, POSTED


def insufficient_funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose status contradicts the available funds."""
    return checks.find_status_mismatches(POSTED.read(spark, data_dir))


def ledger_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose closing balance is inconsistent with their opening balance, amount and status."""
    return checks.find_closing_balance_errors(POSTED.read(spark, data_dir))


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance gaps between an account's consecutive transactions, which may indicate missing rows."""
    return checks.find_balance_chain_breaks(POSTED.read(spark, data_dir))


def atm_denomination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cash withdrawals that do not match a standard ATM amount."""
    return checks.find_nonstandard_withdrawals(POSTED.read(spark, data_dir))


def transfer_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers outside the allowed amount range."""
    return checks.find_out_of_range_transfers(POSTED.read(spark, data_dir))


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each known account by month from its master balance, applying or declining every transaction."""
    return replay_ledger(POSTED.read(spark, data_dir), ACCOUNTS.read(spark, data_dir))


def external_ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay accounts missing from the master, starting each month from its first reported opening balance."""
    return replay_external(POSTED.read(spark, data_dir), ACCOUNTS.read(spark, data_dir))


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's monthly balances, inflows, outflows, declines and unreconciled difference."""
    return monthly_statements(POSTED.read(spark, data_dir))
