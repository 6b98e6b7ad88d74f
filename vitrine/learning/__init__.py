"""Models trained on cleaned data: clustering, churn, forecasting, pricing and recommendations."""
