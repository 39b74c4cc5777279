COLUMNS('^(cml|cel|gold|g_h1|mold|mg_h2|mg_h1_3|pentosidine|argpyrimidine)$')
