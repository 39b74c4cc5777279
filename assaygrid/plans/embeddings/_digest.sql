list_transform(range(8), lambda i: (1 + ('0x' || md5(i || ':' || text)[:4])::INTEGER) / 65536)
