-- A drained stream gives the city-days of a full build.
-- uses: build_warehouse
FROM build_warehouse
