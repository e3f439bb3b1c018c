"""Statistical and ML models: risk scoring, adjusted CSAT, remark themes, forecasting and staffing."""
