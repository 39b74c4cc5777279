if(isfinite(cml), cml, 0) + if(isfinite(cel), cel, 0) + if(isfinite(gold), gold, 0)
    + if(isfinite(g_h1), g_h1, 0) + if(isfinite(mold), mold, 0) + if(isfinite(mg_h2), mg_h2, 0)
    + if(isfinite(mg_h1_3), mg_h1_3, 0) + if(isfinite(pentosidine), pentosidine, 0)
    + if(isfinite(argpyrimidine), argpyrimidine, 0) AS total,
if(isfinite(gold), gold, 0) + if(isfinite(mold), mold, 0)
    + if(isfinite(pentosidine), pentosidine, 0) AS crosslinking_subtotal,
if(isfinite(cml), cml, 0) + if(isfinite(cel), cel, 0) + if(isfinite(g_h1), g_h1, 0)
    + if(isfinite(mg_h2), mg_h2, 0) + if(isfinite(mg_h1_3), mg_h1_3, 0)
    + if(isfinite(argpyrimidine), argpyrimidine, 0) AS noncrosslinking_subtotal
