"""Statistical models over the stored tables: similarity, common factors, categories and anomalies."""
