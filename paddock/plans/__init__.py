"""The jobs: bronze-to-gold layers, reports, lap analytics, quality checks and models."""
