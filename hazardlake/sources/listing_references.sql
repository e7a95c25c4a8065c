SELECT start_row, pos, reference FROM refs
