"""Readers for the shop's event tables and raw topics, and generated inputs."""
