"""Readers for the search log, requests, truth labels and raw export lines."""
