"""Inputs and outputs: tables, validated loads with quarantine, text files, deliveries."""
