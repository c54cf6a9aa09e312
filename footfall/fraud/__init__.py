"""Fraud scoring for insurance claims: features, training, evaluation, bias and explanations."""
