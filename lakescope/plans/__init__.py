"""Jobs over a metadata export and the profiles built on a lake snapshot."""
