"""Forecasters that feed the reconciliation operators: stand-ins, calendar averages,
seasonal autoregression, the additive seasonal model and the random forest."""
