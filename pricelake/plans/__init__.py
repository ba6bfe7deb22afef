"""One job per report: functions of (spark, folder of tables) -> DataFrame."""
