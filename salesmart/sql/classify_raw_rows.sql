SELECT row_seq, source_file, reject_reason FROM classified
