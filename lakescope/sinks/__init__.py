"""Writers: versioned bookkeeping tables, resumable batch output, session views."""
