"""Readers and writers for shared temporary storage, CSV folders, catalog layers and keyed tables."""
